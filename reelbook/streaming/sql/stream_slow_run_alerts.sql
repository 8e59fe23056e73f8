SELECT seq, suite_id, test_name, execution_time, avg(execution_time) OVER recent AS baseline_time
FROM (SELECT DISTINCT * FROM query_runs)
WINDOW recent AS (PARTITION BY test_name ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND baseline_time > 0 AND execution_time > 3 * baseline_time
