-- down_alerts: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
),
up AS (
  SELECT DISTINCT ON (instance, ts) coalesce(labels['instance'], '') AS instance,
         coalesce(labels['env'], '') AS env, ts, value
  FROM samples WHERE metric = 'up' AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')
),
marked AS (
  SELECT *, lead(ts) OVER w AS next_ts,
         sum(CASE WHEN value = 0 THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS grp
  FROM up WINDOW w AS (PARTITION BY instance ORDER BY ts)
),
runs AS (
  SELECT instance, grp, list(ts ORDER BY ts) AS times, list(next_ts ORDER BY ts) AS nexts,
         arg_min(env, ts) AS env
  FROM marked WHERE value = 0 GROUP BY instance, grp
)
SELECT instance, times[1] AS started_at, times[2] AS fired_at, nexts[len(nexts)] AS resolved_at, env,
       'critical' AS severity, 'Service ' || instance || ' is down.' AS message
FROM runs WHERE len(times) >= 2
