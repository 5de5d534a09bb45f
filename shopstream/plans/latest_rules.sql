-- latest_rules: DuckDB statement of this query's result over the input tables.
WITH rules AS (
  SELECT DISTINCT ON (seq) seq, changed_at, coalesce(product_name, '') AS product_name,
         coalesce(blocked, false) AS blocked
  FROM rule_changes
)
SELECT product_name, arg_max(blocked, seq) AS blocked, max(seq) AS rule_seq
FROM rules GROUP BY product_name
