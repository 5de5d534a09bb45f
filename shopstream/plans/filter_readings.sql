-- filter_readings: DuckDB statement of this query's result over the input tables.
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
)
SELECT scraped_at, host, object_name, attribute, value FROM filtered
