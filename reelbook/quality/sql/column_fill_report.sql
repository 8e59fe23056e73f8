WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * FROM movies UNION ALL BY NAME SELECT NULL AS id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT column_name,
       count(id) AS total_rows,
       count(id) FILTER (cell IS NULL) AS null_rows,
       count(id) FILTER (trim(cell, ' ') = '') AS blank_rows,
       count(id) FILTER (try_cast(cell AS DOUBLE) = 0 AND column_name IN (
           'movie_id', 'vote_average', 'vote_count', 'revenue', 'runtime', 'popularity', 'budget', 'release_year'
       )) AS zero_rows,
       (total_rows - null_rows - blank_rows - zero_rows) / nullif(total_rows, 0) AS filled_share
FROM cells
GROUP BY column_name
