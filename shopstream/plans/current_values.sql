-- current_values: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
),
latest AS (
  SELECT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_keys(labels)),
           lambda k: k || '="' || labels[k] || '"'), ','), '') || '}' AS series, max((ts, value)) AS l
  FROM samples
  WHERE metric = 'kafka_log_size' AND coalesce(labels['env'], '') = 'fleet-00-a'
    AND ts <= (SELECT max(ts) FROM metric_samples)
    AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')
  GROUP BY ALL
)
SELECT series, l[1] AS ts, l[2] AS value,
       CAST(row_number() OVER (ORDER BY l[2] DESC, series) AS INTEGER) AS rank
FROM latest
