-- successful_searches_per_shopper: DuckDB statement of this query's result over the input tables.
WITH feed AS (
  SELECT DISTINCT ON (seq) seq, coalesce(product_id, '') AS product_id, coalesce(name, '') AS name,
         coalesce(sku, '') AS sku, coalesce(brand, '') AS brand, coalesce(category, '') AS category,
         coalesce(description, '') AS description, coalesce(price_amount, 0.0) AS amount,
         coalesce(price_currency, '') AS currency, coalesce(available_stock, 0) AS available_stock,
         coalesce(list_transform(from_json(tags, '["VARCHAR"]'), lambda t: coalesce(t, '')), [])
           AS tags,
         coalesce(store_id, '') AS store_id
  FROM product_feed
),
rules AS (
  SELECT DISTINCT ON (seq) seq, changed_at, coalesce(product_name, '') AS product_name,
         coalesce(blocked, false) AS blocked
  FROM rule_changes
),
ruled AS (
  SELECT f.*, coalesce(r.blocked, false) AS is_blocked
  FROM feed f ASOF LEFT JOIN rules r ON f.name = r.product_name AND f.seq >= r.seq
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN length(product_id) > 100 THEN 'product_id_length' END,
      CASE WHEN length(name) > 100 THEN 'name_length' END,
      CASE WHEN length(sku) > 100 THEN 'sku_length' END,
      CASE WHEN length(brand) > 100 THEN 'brand_length' END,
      CASE WHEN length(category) > 100 THEN 'category_length' END,
      CASE WHEN length(store_id) > 100 THEN 'store_id_length' END,
      CASE WHEN length(currency) > 30 THEN 'currency_length' END,
      CASE WHEN len(list_filter(tags, lambda t: length(t) > 30)) > 0 THEN 'tag_length' END,
      CASE WHEN isnan(amount) OR isinf(amount) OR TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)) IS NULL
                OR abs(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 1e16 THEN 'price_range' END,
      CASE WHEN available_stock NOT BETWEEN -2147483648 AND 2147483647 THEN 'stock_range' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ruled WHERE NOT is_blocked
),
built AS (
  SELECT product_id, store_id, arg_max(name, seq) AS name, arg_max(brand, seq) AS brand,
         arg_max(category, seq) AS category
  FROM checked WHERE len(reasons) = 0 GROUP BY product_id, store_id
),
searches AS (
  SELECT seq, searched_at, username, term,
         CASE WHEN term <> '' THEN lower(regexp_replace(term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'g'))
         END AS pat
  FROM (SELECT DISTINCT ON (seq) seq, searched_at, coalesce(username, '') AS username,
               CASE WHEN strlen(coalesce(term, '')) <= 100 THEN coalesce(term, '') ELSE left(coalesce(term, ''), list_max(list_filter(range(0, length(coalesce(term, '')) + 1), lambda k: strlen(left(coalesce(term, ''), k)) <= 100))) END AS term
        FROM search_log)
),
hits AS (
  SELECT seq, product_id, store_id, name FROM (
    SELECT s.seq, c.product_id, c.store_id, c.name,
           row_number() OVER (PARTITION BY s.seq ORDER BY c.name, c.product_id, c.store_id) AS rn
    FROM searches s JOIN built c ON lower(c.name) LIKE s.pat ESCAPE '\')
  WHERE rn = 1
),
answers AS (
  SELECT s.seq, s.searched_at, s.username, s.term,
         CASE WHEN s.term = '' THEN 'invalid' WHEN h.seq IS NOT NULL THEN 'found'
              ELSE 'not_found' END AS status,
         h.product_id, h.store_id, h.name
  FROM searches s LEFT JOIN hits h ON s.seq = h.seq
)
SELECT arg_min(username, seq) AS username, count(*) AS events
FROM answers WHERE status = 'found' AND username <> '' GROUP BY lower(username)
