-- series_rollup: DuckDB statement of this query's result over the input tables.
WITH samples AS (
  SELECT ts, metric, CAST(CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels, value FROM metric_samples
),
s AS (
  SELECT DISTINCT ON (series, ts) metric || '{' || coalesce(array_to_string(list_transform(
           list_sort(map_keys(labels)), lambda k: k || '="' || labels[k] || '"'), ','), '') || '}'
           AS series, ts, value
  FROM samples WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')
)
SELECT series, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, ts) AS last_value
FROM s GROUP BY ALL
