WITH boxes AS (
    SELECT category,
           quantile_cont(execution_time, 0.25) AS q1,
           quantile_cont(execution_time, 0.5) AS median_time,
           quantile_cont(execution_time, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence,
           q3 + 1.5 * (q3 - q1) AS high_fence
    FROM query_runs
    GROUP BY category
)
SELECT category, count(*) AS run_count, q1, median_time, q3,
       least(q1, min(execution_time) FILTER (execution_time >= low_fence)) AS low_whisker,
       greatest(q3, max(execution_time) FILTER (execution_time <= high_fence)) AS high_whisker,
       count(*) FILTER (execution_time < low_fence) AS low_outliers,
       count(*) FILTER (execution_time > high_fence) AS high_outliers
FROM query_runs
JOIN boxes USING (category)
GROUP BY category, q1, median_time, q3
