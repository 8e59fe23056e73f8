WITH suites AS (
    SELECT suite_id,
           count(*) AS total_tests,
           sum(execution_time) AS total_time,
           avg(execution_time) AS average_time,
           first(test_name ORDER BY execution_time, seq) AS fastest_test,
           first(test_name ORDER BY execution_time DESC, seq) AS slowest_test
    FROM query_runs
    GROUP BY suite_id
),
categories AS (
    SELECT suite_id,
           first(category ORDER BY mean_time, category) AS fastest_category,
           first(category ORDER BY mean_time DESC, category) AS slowest_category
    FROM (SELECT suite_id, category, round_even(avg(execution_time), 4) AS mean_time FROM query_runs GROUP BY ALL)
    WHERE category IS NOT NULL
    GROUP BY suite_id
)
SELECT suites.*, fastest_category, slowest_category,
       count(pair_id) AS comparisons,
       count(pair_id) FILTER (traditional_time > 0 AND kv_time < traditional_time) AS kv_wins,
       count(pair_id) FILTER (NOT (traditional_time > 0 AND kv_time < traditional_time)) AS traditional_wins
FROM suites
LEFT JOIN categories USING (suite_id)
LEFT JOIN paired_runs USING (suite_id)
GROUP BY ALL
