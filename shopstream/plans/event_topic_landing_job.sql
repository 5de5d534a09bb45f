-- event_topic_landing_job: DuckDB statement of this query's result over the input tables.
WITH bodies AS (
  SELECT partition, "offset", "timestamp", TRY(decode(unhex(substr(h, 11)))) AS line
  FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", hex(value) AS h
        FROM topic_records WHERE topic = 'shop.find.events')
  WHERE length(h) >= 10 AND substr(h, 1, 2) = '00' AND substr(h, 3, 8) = '00000003'
),
decoded AS (
  SELECT partition, "offset", "timestamp",
         coalesce(line ->> '$.username', '') AS username,
         coalesce(line ->> '$.product_name', '') AS product_name,
         coalesce(line ->> '$.brand', '') AS brand,
         coalesce(line ->> '$.category', '') AS category,
         {'amount': coalesce(CAST(json_extract(line, '$.price.amount') AS DOUBLE), 0.0),
           'currency': coalesce(line ->> '$.price.currency', '')} AS price,
         coalesce(list_transform(from_json(json_extract(line, '$.tags'), '["VARCHAR"]'),
                                 lambda t: coalesce(t, '')), []) AS tags,
         coalesce(map_from_entries(list_transform(map_entries(
                    from_json(json_extract(line, '$.specifications'), '"MAP(VARCHAR, VARCHAR)"')),
                    lambda e: {'key': e.key, 'value': coalesce(e.value, '')})), MAP {})
           AS specifications,
         coalesce(line ->> '$.store_id', '') AS store_id
  FROM bodies
  WHERE json_valid(line) AND coalesce(json_type(line, '$.description'), 'NULL') IN ('VARCHAR', 'NULL') AND json_type(line) = 'OBJECT'
    AND coalesce(json_type(line, '$.username'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(line, '$.product_name'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(line, '$.brand'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(line, '$.category'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(line, '$.store_id'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(line, '$.price'), 'NULL') = 'NULL'
         OR (json_type(line, '$.price') = 'OBJECT' AND coalesce(json_type(line, '$.price.amount'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
             AND coalesce(json_type(line, '$.price.currency'), 'NULL') IN ('VARCHAR', 'NULL')))
    AND (coalesce(json_type(line, '$.tags'), 'NULL') = 'NULL'
         OR (json_type(line, '$.tags') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(line, '$.tags[*]'),
                          lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)))
    AND (coalesce(json_type(line, '$.specifications'), 'NULL') = 'NULL'
         OR (json_type(line, '$.specifications') = 'OBJECT'
             AND coalesce(list_bool_and(list_transform(json_extract(line, '$.specifications.*'),
                          lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)))
)
SELECT partition, "offset", lower(username) AS log_user, username, product_name, brand, category,
       price, tags, specifications, store_id
FROM decoded
