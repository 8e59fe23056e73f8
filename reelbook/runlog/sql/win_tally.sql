SELECT count(*) AS total_pairs,
       count(*) FILTER (traditional_time > 0 AND kv_time < traditional_time) AS kv_wins,
       total_pairs - kv_wins AS traditional_wins,
       count(*) FILTER (traditional_time <= 0) AS undecided,
       100 * kv_wins / nullif(total_pairs - undecided, 0) AS kv_percent,
       100 - kv_percent AS traditional_percent,
       CASE sign(kv_wins - traditional_wins)
           WHEN 1 THEN 'Key-Value' WHEN 0 THEN 'Draw' ELSE 'Traditional' END AS verdict
FROM paired_runs
