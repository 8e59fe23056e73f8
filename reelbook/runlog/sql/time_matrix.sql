SELECT suite_id,
       category,
       count(*) AS run_count,
       list_resize(list(execution_time ORDER BY seq), max(count(*)) OVER (PARTITION BY suite_id), 0) AS times
FROM query_runs
WHERE category IS NOT NULL
GROUP BY suite_id, category
