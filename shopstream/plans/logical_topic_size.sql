-- logical_topic_size: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
),
bounds AS (SELECT epoch_us(min(ts)) AS lo FROM metric_samples),
picked AS (
  SELECT ts, metric, labels, value,
         make_timestamp((SELECT lo FROM bounds) + (epoch_us(ts) - (SELECT lo FROM bounds))
           // 60000000 * 60000000) AS step_start
  FROM samples WHERE metric IN ('kafka_log_size', 'kafka_cluster_partition_replicascount') AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') AND coalesce(labels['env'], '') = 'fleet-00-a'
),
chosen AS (
  SELECT step_start, metric, CAST(labels AS VARCHAR) AS series, coalesce(labels['topic'], '') AS topic, coalesce(labels['partition'], '') AS partition,
         arg_max(value, (ts, value)) AS value
  FROM picked GROUP BY ALL
),
parts AS (
  SELECT step_start, topic, partition,
         sum(value) FILTER (WHERE metric = 'kafka_log_size') AS s,
         sum(value) FILTER (WHERE metric = 'kafka_cluster_partition_replicascount') AS r
  FROM chosen GROUP BY ALL
)
SELECT step_start, topic, sum(s / r) AS size FROM parts
WHERE s IS NOT NULL AND r IS NOT NULL AND r <> 0 GROUP BY ALL
