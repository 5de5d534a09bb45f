-- block_intervals: DuckDB statement of this query's result over the input tables.
WITH rules AS (
  SELECT DISTINCT ON (seq) seq, changed_at, coalesce(product_name, '') AS product_name,
         coalesce(blocked, false) AS blocked
  FROM rule_changes
),
starts AS (
  SELECT *, lag(blocked) OVER (PARTITION BY product_name ORDER BY seq) AS prev FROM rules
)
SELECT s.product_name, s.seq AS blocked_from_seq,
       (SELECT min(e.seq) FROM rules e
        WHERE e.product_name = s.product_name AND e.seq > s.seq AND NOT e.blocked) AS blocked_to_seq,
       s.changed_at
FROM starts s WHERE s.blocked AND NOT coalesce(s.prev, false)
