-- rule_topic_block_list: DuckDB statement of this query's result over the input tables.
WITH bodies AS (
  SELECT partition, "offset", "timestamp", "key", TRY(decode(unhex(substr(h, 11)))) AS line
  FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", "key",
               hex(value) AS h
        FROM topic_records WHERE topic = 'shop.products.rules')
  WHERE length(h) >= 10 AND substr(h, 1, 2) = '00' AND substr(h, 3, 8) = '00000002'
    AND json_valid(line) AND json_type(line) = 'OBJECT'
),
topic_rules AS (
  SELECT partition, "offset", "timestamp", coalesce(line ->> '$.product_name', '') AS product_name,
         coalesce(CAST(json_extract(line, '$.blocked') AS BOOLEAN), false) AS blocked
  FROM bodies
  WHERE coalesce(json_type(line, '$.product_name'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(line, '$.blocked'), 'NULL') IN ('BOOLEAN', 'NULL')
),
per_partition AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_name, partition
                                              ORDER BY "offset" DESC) AS rn FROM topic_rules)
  WHERE rn = 1
)
SELECT product_name, blocked, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name
                               ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rk
  FROM per_partition) WHERE rk = 1
