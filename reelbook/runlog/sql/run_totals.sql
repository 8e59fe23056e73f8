SELECT count(*) AS total_tests,
       sum(execution_time) AS total_time,
       avg(execution_time) AS average_time,
       median(execution_time) AS median_time
FROM query_runs
