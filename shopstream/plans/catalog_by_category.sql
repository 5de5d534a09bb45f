-- catalog_by_category: DuckDB statement of this query's result over the input tables.
SELECT category, price_currency, count(*) AS products,
       count(*) FILTER (WHERE available_stock > 0) AS in_stock,
       min(price_amount) AS min_price, max(price_amount) AS max_price,
       avg(CAST(price_amount AS DOUBLE)) AS avg_price
FROM catalog_snapshot GROUP BY category, price_currency
