-- publish_topic_records: DuckDB statement of this query's result over the input tables.
WITH rules AS (
  SELECT DISTINCT ON (seq) seq, changed_at, coalesce(product_name, '') AS product_name,
         coalesce(blocked, false) AS blocked
  FROM rule_changes
)
SELECT seq, 'shop.products.rules' AS topic, encode(product_name) AS key,
       unhex('0000000002') || encode(CAST(json_object('product_name', product_name,
                                                      'blocked', blocked) AS VARCHAR)) AS value
FROM rules
