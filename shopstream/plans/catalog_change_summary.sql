-- catalog_change_summary: DuckDB statement of this query's result over the input tables.
WITH feed AS (
  SELECT DISTINCT ON (seq) seq, coalesce(product_id, '') AS product_id, coalesce(name, '') AS name,
         coalesce(sku, '') AS sku, coalesce(brand, '') AS brand, coalesce(category, '') AS category,
         coalesce(description, '') AS description, coalesce(price_amount, 0.0) AS amount,
         coalesce(price_currency, '') AS currency, coalesce(available_stock, 0) AS available_stock,
         coalesce(list_transform(from_json(tags, '["VARCHAR"]'), lambda t: coalesce(t, '')), [])
           AS tags,
         coalesce(list_transform(from_json(images, '[{"url": "VARCHAR", "alt": "VARCHAR"}]'),
                                 lambda i: {'url': coalesce(i.url, ''), 'alt': coalesce(i.alt, '')}),
                  []) AS images,
         coalesce(map_from_entries(list_transform(map_entries(
                    from_json(specifications, '"MAP(VARCHAR, VARCHAR)"')),
                    lambda e: {'key': e.key, 'value': coalesce(e.value, '')})),
                  MAP {}) AS specifications,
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
rows AS (
  SELECT seq, product_id, store_id, name, sku, brand, category, description,
         CAST(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price_amount, currency AS price_currency,
         CAST(available_stock AS INTEGER) AS available_stock, tags, images, specifications
  FROM checked WHERE len(reasons) = 0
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
merged AS (SELECT product_id, store_id, name, sku, brand, category, description, price_amount, price_currency, available_stock, tags, images, specifications, seq FROM stored UNION ALL SELECT product_id, store_id, name, sku, brand, category, description, price_amount, price_currency, available_stock, tags, images, specifications, seq FROM rows),
refreshed AS (SELECT product_id, store_id, name, sku, brand, category, description, price_amount, price_currency, available_stock, tags, images, specifications, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY seq DESC) AS rn FROM merged)
WHERE rn = 1)
SELECT n.product_id, n.store_id,
       CASE WHEN o.seq IS NULL THEN 'inserted' WHEN o.seq <> n.seq THEN 'updated'
            ELSE 'unchanged' END AS change,
       o.seq AS old_seq, n.seq AS new_seq
FROM refreshed n LEFT JOIN catalog_snapshot o USING (product_id, store_id)
