-- redelivered_records: DuckDB statement of this query's result over the input tables.
SELECT 'product_feed' AS stream, seq, count(*) AS copies, count(DISTINCT md5(CAST(x AS VARCHAR))) = 1 AS identical FROM (SELECT seq, product_feed AS x FROM product_feed) GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'rule_changes' AS stream, seq, count(*) AS copies, count(DISTINCT md5(CAST(x AS VARCHAR))) = 1 AS identical FROM (SELECT seq, rule_changes AS x FROM rule_changes) GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'search_log' AS stream, seq, count(*) AS copies, count(DISTINCT md5(CAST(x AS VARCHAR))) = 1 AS identical FROM (SELECT seq, search_log AS x FROM search_log) GROUP BY seq HAVING count(*) > 1
