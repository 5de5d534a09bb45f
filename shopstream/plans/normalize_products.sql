-- normalize_products: DuckDB statement of this query's result over the input tables.
SELECT seq, coalesce(product_id, '') AS product_id, coalesce(name, '') AS name,
       coalesce(sku, '') AS sku, coalesce(brand, '') AS brand, coalesce(category, '') AS category,
       coalesce(description, '') AS description,
       {'amount': coalesce(price_amount, 0.0), 'currency': coalesce(price_currency, '')} AS price,
       coalesce(available_stock, 0) AS available_stock,
       coalesce(list_transform(from_json(tags, '["VARCHAR"]'), lambda t: coalesce(t, '')), []) AS tags,
       coalesce(list_transform(from_json(images, '[{"url": "VARCHAR", "alt": "VARCHAR"}]'),
                               lambda i: {'url': coalesce(i.url, ''), 'alt': coalesce(i.alt, '')}),
                []) AS images,
       coalesce(map_from_entries(list_transform(map_entries(
                  from_json(specifications, '"MAP(VARCHAR, VARCHAR)"')),
                  lambda e: {'key': e.key, 'value': coalesce(e.value, '')})), MAP {}) AS specifications,
       coalesce(store_id, '') AS store_id
FROM product_feed
