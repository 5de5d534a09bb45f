-- approx_top_terms: DuckDB statement of this query's result over the input tables.
WITH searches AS (
  SELECT seq, searched_at, username, term,
         CASE WHEN term <> '' THEN lower(regexp_replace(term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'g'))
         END AS pat
  FROM (SELECT DISTINCT ON (seq) seq, searched_at, coalesce(username, '') AS username,
               CASE WHEN strlen(coalesce(term, '')) <= 100 THEN coalesce(term, '') ELSE left(coalesce(term, ''), list_max(list_filter(range(0, length(coalesce(term, '')) + 1), lambda k: strlen(left(coalesce(term, ''), k)) <= 100))) END AS term
        FROM search_log)
)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches
FROM (SELECT lower(term) AS term, count(*) AS searches FROM searches WHERE term <> ''
      GROUP BY 1 ORDER BY searches DESC, term LIMIT 10)
