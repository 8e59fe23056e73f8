SELECT test_name,
       count(*) AS total_pairs,
       count(*) FILTER (kv_rows = 0) AS empty_kv_results,
       count(*) FILTER (fair) AS fair_pairs,
       count(*) FILTER (fair AND kv_time < traditional_time) AS kv_wins,
       geomean(CASE WHEN fair THEN kv_time / traditional_time END) AS kv_time_ratio
FROM (SELECT *, least(kv_time, traditional_time, kv_rows, traditional_rows) > 0 AS fair FROM paired_runs)
GROUP BY test_name
