SELECT category,
       count(*) AS run_count,
       sum(execution_time) AS total_time,
       100 * run_count / sum(run_count) OVER () AS run_percent,
       100 * total_time / nullif(sum(total_time) OVER (), 0) AS time_percent
FROM query_runs
WHERE category IS NOT NULL
GROUP BY category
