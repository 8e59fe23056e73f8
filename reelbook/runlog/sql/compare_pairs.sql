SELECT *,
       CASE WHEN traditional_time <= 0 THEN NULL
            WHEN kv_time < traditional_time THEN 'Key-Value'
            ELSE 'Traditional' END AS winner,
       CASE winner WHEN 'Key-Value' THEN (traditional_time - kv_time) / traditional_time * 100
                   WHEN 'Traditional' THEN (kv_time - traditional_time) / kv_time * 100 END AS improvement
FROM paired_runs
