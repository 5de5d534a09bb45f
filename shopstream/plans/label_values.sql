-- label_values: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
)
SELECT DISTINCT labels['topic'] AS value FROM samples
WHERE metric = 'kafka_log_size' AND labels['topic'] IS NOT NULL
