WITH days AS (
    SELECT test_name, finished_at::DATE AS run_date, count(*) AS run_count, avg(execution_time) AS mean_time
    FROM query_runs
    GROUP BY ALL
),
compared AS (
    SELECT days.*, avg(earlier.execution_time) AS baseline_time
    FROM days
    LEFT JOIN query_runs earlier
           ON earlier.test_name = days.test_name AND earlier.finished_at::DATE BETWEEN run_date - 7 AND run_date - 1
    GROUP BY ALL
)
SELECT *,
       CASE WHEN baseline_time > 0 THEN mean_time / baseline_time END AS slowdown,
       coalesce(slowdown > 2, false) AS is_slow
FROM compared
