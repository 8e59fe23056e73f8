(SELECT 'fastest' AS extreme, * FROM query_runs ORDER BY execution_time, seq LIMIT 1)
UNION ALL
(SELECT 'slowest', * FROM query_runs ORDER BY execution_time DESC, seq LIMIT 1)
