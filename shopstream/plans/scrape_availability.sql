-- scrape_availability: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
),
up AS (
  SELECT DISTINCT ON (instance, ts) coalesce(labels['instance'], '') AS instance,
         coalesce(labels['env'], '') AS env, ts, value
  FROM samples WHERE metric = 'up' AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')
)
SELECT instance, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS scrapes,
       count(*) FILTER (WHERE value = 1) AS up_scrapes,
       count(*) FILTER (WHERE value = 1) / count(*) AS availability
FROM up GROUP BY ALL
