-- ingest_rule_bodies: DuckDB statement of this query's result over the input tables.
WITH rule_bodies AS (
  SELECT request_id, coalesce(body ->> '$.name', '') AS product_name,
         coalesce(CAST(json_extract(body, '$.blocked') AS BOOLEAN), false) AS blocked
  FROM http_requests
  WHERE method = 'POST' AND url = '/v1/filter/products' AND content_type = 'application/json'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$.blocked'), 'NULL') IN ('BOOLEAN', 'NULL')
)
SELECT * FROM rule_bodies
