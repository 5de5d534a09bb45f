-- check_products: DuckDB statement of this query's result over the input tables.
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
  FROM feed
)
SELECT seq, product_id, store_id, len(reasons) = 0 AS valid, reasons FROM checked
