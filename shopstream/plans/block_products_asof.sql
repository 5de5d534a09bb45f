-- block_products_asof: DuckDB statement of this query's result over the input tables.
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
)
SELECT seq, product_id, store_id, name FROM ruled WHERE NOT is_blocked
