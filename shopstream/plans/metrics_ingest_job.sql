-- metrics_ingest_job: DuckDB statement of this query's result over the input tables.
WITH kept AS (
  SELECT *, split_part(object_name, ':', 1) AS domain,
         string_split(substr(object_name, strpos(object_name, ':') + 1), ',') AS props
  FROM jmx_readings
),
filtered AS (
  SELECT * FROM kept
  WHERE (domain IN ('java.lang', 'kafka.cluster', 'kafka.log')
         OR (domain = 'kafka.server'
             AND list_sort(props) = list_sort(['type=KafkaServer', 'name=BrokerState']))
         OR (domain = 'kafka.server' AND list_contains(props, 'type=BrokerTopicMetrics')))
    AND NOT (domain = 'java.lang' AND list_contains(props, 'type=ClassLoading'))
    AND NOT domain = 'kafka.utils'
    AND NOT (domain = 'kafka.log' AND list_contains(props, 'type=Log')
             AND list_contains(props, 'name=LogEndOffset'))
    AND NOT (domain = 'kafka.cluster' AND list_contains(props, 'type=Partition')
             AND list_contains(props, 'name=UnderReplicated'))
),
texts AS (
  SELECT scraped_at, host, object_name, attribute, value,
         split_part(object_name, ':', 1) || '<'
           || replace(substr(object_name, strpos(object_name, ':') + 1), ',', ', ') || '><'
           || CASE WHEN strpos(attribute, '.') > 0
                   THEN regexp_extract(attribute, '^(.*)\.[^.]*$', 1) ELSE '' END
           || '>' || regexp_extract(attribute, '[^.]*$') AS text
  FROM filtered WHERE value IS NOT NULL
),
firsts AS (
  SELECT * FROM (
    SELECT t.*, r.rule_no, r.pattern, r.name AS name_tpl, r.labels AS labels_tpl,
           row_number() OVER (PARTITION BY t.scraped_at, t.host, t.object_name, t.attribute
                              ORDER BY r.rule_no) AS rn
    FROM texts t JOIN relabel_rules r ON regexp_full_match(t.text, r.pattern))
  WHERE rn = 1
),
caps AS (
  SELECT *, regexp_extract(text, pattern, 1) AS c1, regexp_extract(text, pattern, 2) AS c2,
         regexp_extract(text, pattern, 3) AS c3
  FROM firsts
)
SELECT scraped_at AS ts,
       regexp_replace(lower(replace(replace(replace(name_tpl, '$3', c3), '$2', c2), '$1', c1)),
                      '[^a-zA-Z0-9_:]', '_', 'g') AS metric,
       map_concat(coalesce(map_from_entries(list_transform(map_entries(
                    from_json(labels_tpl, '"MAP(VARCHAR, VARCHAR)"')),
                    lambda e: {'key': e.key,
                               'value': replace(replace(replace(e.value, '$3', c3), '$2', c2),
                                                '$1', c1)})), MAP {}),
                  MAP {'instance': host || ':9991'}) AS labels,
       value
FROM caps
