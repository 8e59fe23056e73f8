WITH means AS (
    SELECT category, round_even(avg(execution_time), 4) AS mean_time
    FROM query_runs
    WHERE category IS NOT NULL
    GROUP BY category
)
(SELECT 'fastest' AS extreme, * FROM means ORDER BY mean_time, category LIMIT 1)
UNION ALL
(SELECT 'slowest', * FROM means ORDER BY mean_time DESC, category LIMIT 1)
