SELECT category, row_number() OVER (PARTITION BY category ORDER BY seq) - 1 AS ordinal, seq, test_name, execution_time
FROM query_runs
WHERE category IS NOT NULL
