SELECT category,
       count(*) AS run_count,
       round_even(avg(execution_time), 4) AS mean_time,
       round_even(stddev_samp(execution_time), 4) AS std_time,
       round_even(min(execution_time), 4) AS min_time,
       round_even(max(execution_time), 4) AS max_time,
       round_even(sum(execution_time), 4) AS total_time,
       round_even(avg(row_count), 4) AS mean_rows,
       sum(row_count)::BIGINT AS total_rows
FROM query_runs
WHERE category IS NOT NULL
GROUP BY category
