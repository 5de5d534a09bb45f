-- select_series: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
)
SELECT DISTINCT ON (series, ts) metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_keys(labels)),
           lambda k: k || '="' || labels[k] || '"'), ','), '') || '}' AS series, ts, value
FROM samples
WHERE metric = 'kafka_log_size' AND coalesce(labels['env'], '') = 'fleet-00-a'
  AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 1 HOUR
  AND ts <= (SELECT max(ts) FROM metric_samples)
