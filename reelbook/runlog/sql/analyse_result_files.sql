WITH arrays AS (
    SELECT file_id, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS runs
    FROM result_files
),
objects AS (
    SELECT file_id, unnest(runs) AS run
    FROM arrays
    WHERE list_bool_and([coalesce(json_type(run) = 'OBJECT', false) FOR run IN runs])
),
runs AS (
    SELECT file_id, run ->> 'category' AS category, try_cast(run ->> 'execution_time' AS DOUBLE) AS seconds,
           try_cast(run ->> 'row_count' AS BIGINT) AS row_count
    FROM objects
    WHERE category IS NOT NULL AND seconds IS NOT NULL AND row_count IS NOT NULL AND (run ->> 'test_name') IS NOT NULL
      AND try_cast(run ->> 'timestamp' AS TIMESTAMP) IS NOT NULL
),
boxed AS (SELECT *, quantile_cont(seconds, [0.25, 0.75]) OVER (PARTITION BY category) AS box FROM runs)
SELECT category, count(*) AS run_count, count(DISTINCT file_id) AS suite_count, sum(seconds) AS total_time,
       sum(seconds) / nullif(sum(sum(seconds)) OVER (), 0) * 100 AS time_percent, sum(row_count)::BIGINT AS total_rows,
       median(seconds) AS median_time, count(*) FILTER (seconds > box[2] + 1.5 * (box[2] - box[1])) AS high_outliers
FROM boxed
GROUP BY category
