-- consumer_lag_by_client: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
),
bounds AS (SELECT epoch_us(min(ts)) AS lo FROM metric_samples),
picked AS (
  SELECT ts, metric, labels, value,
         make_timestamp((SELECT lo FROM bounds) + (epoch_us(ts) - (SELECT lo FROM bounds))
           // 60000000 * 60000000) AS step_start
  FROM samples WHERE metric = 'kafka_consumer_fetch_manager_metrics_records_lag' AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') AND coalesce(labels['env'], '') = 'fleet-00-a' AND coalesce(labels['topic'], '') = 't00.an'
),
chosen AS (
  SELECT step_start, metric, CAST(labels AS VARCHAR) AS series, coalesce(labels['topic'], '') AS topic, coalesce(labels['client_id'], '') AS client_id, coalesce(labels['instance'], '') AS instance,
         arg_max(value, (ts, value)) AS value
  FROM picked GROUP BY ALL
)
SELECT step_start, topic, client_id, instance, sum(value) AS lag FROM chosen GROUP BY ALL
