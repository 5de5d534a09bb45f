-- top_found_products: DuckDB statement of this query's result over the input tables.
WITH searches AS (
  SELECT seq, searched_at, username, term,
         CASE WHEN term <> '' THEN lower(regexp_replace(term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'g'))
         END AS pat
  FROM (SELECT DISTINCT ON (seq) seq, searched_at, coalesce(username, '') AS username,
               CASE WHEN strlen(coalesce(term, '')) <= 100 THEN coalesce(term, '') ELSE left(coalesce(term, ''), list_max(list_filter(range(0, length(coalesce(term, '')) + 1), lambda k: strlen(left(coalesce(term, ''), k)) <= 100))) END AS term
        FROM search_log)
),
catalog AS (SELECT product_id, store_id, name, brand, category FROM catalog_snapshot),
hits AS (
  SELECT seq, product_id, store_id, name FROM (
    SELECT s.seq, c.product_id, c.store_id, c.name,
           row_number() OVER (PARTITION BY s.seq ORDER BY c.name, c.product_id, c.store_id) AS rn
    FROM searches s JOIN catalog c ON lower(c.name) LIKE s.pat ESCAPE '\')
  WHERE rn = 1
),
answers AS (
  SELECT s.seq, s.searched_at, s.username, s.term,
         CASE WHEN s.term = '' THEN 'invalid' WHEN h.seq IS NOT NULL THEN 'found'
              ELSE 'not_found' END AS status,
         h.product_id, h.store_id, h.name
  FROM searches s LEFT JOIN hits h ON s.seq = h.seq
),
finds AS (
  SELECT c.category, a.product_id, a.store_id, c.name, count(*) AS finds
  FROM answers a JOIN catalog c ON a.product_id = c.product_id AND a.store_id = c.store_id
  WHERE a.status = 'found' AND a.username <> '' GROUP BY ALL
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, store_id, name, finds FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY finds DESC, product_id, store_id)
           AS rank FROM finds)
WHERE rank <= 5
