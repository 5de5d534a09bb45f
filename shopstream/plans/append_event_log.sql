-- append_event_log: DuckDB statement of this query's result over the input tables.
WITH searches AS (
  SELECT seq, searched_at, username, term,
         CASE WHEN term <> '' THEN lower(regexp_replace(term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'g'))
         END AS pat
  FROM (SELECT DISTINCT ON (seq) seq, searched_at, coalesce(username, '') AS username,
               CASE WHEN strlen(coalesce(term, '')) <= 100 THEN coalesce(term, '') ELSE left(coalesce(term, ''), list_max(list_filter(range(0, length(coalesce(term, '')) + 1), lambda k: strlen(left(coalesce(term, ''), k)) <= 100))) END AS term
        FROM search_log)
),
stored AS (
  SELECT product_id, store_id, name, sku, brand, category, description, price_amount,
         price_currency, available_stock,
         list_transform(from_json(tags, '["VARCHAR"]'), lambda t: coalesce(t, '')) AS tags,
         list_transform(from_json(images, '[{"url": "VARCHAR", "alt": "VARCHAR"}]'),
                        lambda i: {'url': coalesce(i.url, ''), 'alt': coalesce(i.alt, '')}) AS images,
         from_json(specifications, '"MAP(VARCHAR, VARCHAR)"') AS specifications, seq
  FROM catalog_snapshot
),
catalog AS (SELECT * FROM stored),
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
)
SELECT a.seq, lower(a.username) AS log_user, a.username, c.name AS product_name, c.brand, c.category,
       {'amount': CAST(c.price_amount AS DOUBLE), 'currency': c.price_currency} AS price,
       c.tags, c.specifications, c.store_id
FROM answers a JOIN stored c USING (product_id, store_id)
WHERE a.status = 'found' AND a.username <> ''
