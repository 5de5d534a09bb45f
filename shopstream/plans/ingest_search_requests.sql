-- ingest_search_requests: DuckDB statement of this query's result over the input tables.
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
)
SELECT request_id, received_at,
       CASE WHEN strpos(coalesce(credentials, ''), ':') > 0 THEN split_part(credentials, ':', 1)
            ELSE '' END AS username,
       CASE WHEN strlen(t) <= 100 THEN t ELSE left(t, list_max(list_filter(range(0, length(t) + 1), lambda k: strlen(left(t, k)) <= 100))) END AS term
FROM users
