-- search_request_job: DuckDB statement of this query's result over the input tables.
WITH parsed AS (
  SELECT request_id, received_at, "authorization",
         CASE WHEN strpos(regexp_replace(regexp_extract(CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) ELSE '' END, '(?:^|&)name=([^&]*)', 1), '%[0-9A-Fa-f]{2}', '', 'g'), '%') = 0
              THEN TRY(url_decode(replace(regexp_extract(CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) ELSE '' END, '(?:^|&)name=([^&]*)', 1), '+', ' '))) END AS decoded
  FROM http_requests
  WHERE method = 'GET' AND split_part(url, '?', 1) = '/v1/products'
),
users AS (
  SELECT *, CASE WHEN starts_with(coalesce("authorization", ''), 'Basic ')
                   AND regexp_full_match(substr("authorization", 7), '[A-Za-z0-9+/]*={0,2}')
                   AND length(substr("authorization", 7)) % 4 = 0
                 THEN TRY(decode(from_base64(substr("authorization", 7)))) END AS credentials,
         coalesce(decoded, '') AS t
  FROM parsed
),
requests AS (SELECT request_id, received_at,
       CASE WHEN strpos(coalesce(credentials, ''), ':') > 0 THEN split_part(credentials, ':', 1)
            ELSE '' END AS username,
       CASE WHEN strlen(t) <= 100 THEN t ELSE left(t, list_max(list_filter(range(0, length(t) + 1), lambda k: strlen(left(t, k)) <= 100))) END AS term
FROM users),
searches AS (
  SELECT request_id AS seq, received_at AS searched_at, username, term, CASE WHEN term <> '' THEN lower(regexp_replace(term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'g'))
         END AS pat
  FROM requests
),
catalog AS (SELECT product_id, store_id, name, brand, category FROM catalog_snapshot),
hits AS (
  SELECT seq, product_id, store_id, name FROM (
    SELECT s.seq, c.product_id, c.store_id, c.name,
           row_number() OVER (PARTITION BY s.seq ORDER BY c.name, c.product_id, c.store_id) AS rn
    FROM searches s JOIN catalog c ON lower(c.name) LIKE s.pat ESCAPE '\')
  WHERE rn = 1
),
answers AS (
  SELECT s.seq, s.searched_at, s.username, s.term,
         CASE WHEN s.term = '' THEN 'invalid' WHEN h.seq IS NOT NULL THEN 'found'
              ELSE 'not_found' END AS status,
         h.product_id, h.store_id, h.name
  FROM searches s LEFT JOIN hits h ON s.seq = h.seq
)
SELECT seq AS request_id, username, term, status, product_id, store_id, name FROM answers
