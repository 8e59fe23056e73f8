SELECT date_trunc('hour', finished_at) AS hour_start,
       category,
       count(*) AS run_count,
       count(*) FILTER (row_count = 0) AS empty_runs,
       avg(execution_time) AS mean_time,
       max(execution_time) AS max_time
FROM (SELECT DISTINCT * FROM query_runs)
GROUP BY ALL
