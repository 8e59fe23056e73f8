WITH arrays AS (
    SELECT file_id, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS runs
    FROM result_files
),
objects AS (
    SELECT file_id, generate_subscripts(runs, 1)::INTEGER AS record_no, unnest(runs) AS run
    FROM arrays
    WHERE list_bool_and([coalesce(json_type(run) = 'OBJECT', false) FOR run IN runs])
)
SELECT file_id, record_no,
       run ->> 'category' AS category,
       run ->> 'test_name' AS test_name,
       try_cast(run ->> 'execution_time' AS DOUBLE) AS execution_time,
       try_cast(run ->> 'row_count' AS BIGINT) AS row_count,
       try_cast(run ->> 'timestamp' AS TIMESTAMP) AS finished_at
FROM objects
