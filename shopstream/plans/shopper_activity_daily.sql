-- shopper_activity_daily: DuckDB statement of this query's result over the input tables.
SELECT CAST(timezone('UTC', searched_at) AS DATE) AS day, count(*) AS searches,
       count(*) FILTER (WHERE username <> '') AS named,
       count(DISTINCT lower(username)) FILTER (WHERE username <> '') AS shoppers
FROM (SELECT DISTINCT ON (seq) seq, searched_at, coalesce(username, '') AS username FROM search_log)
GROUP BY ALL
