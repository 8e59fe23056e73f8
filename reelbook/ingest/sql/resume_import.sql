WITH judged AS (
    SELECT batch_no, movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY batch_no, arrival_no) = 1
               AND NOT EXISTS (FROM movies WHERE movies.movie_id = movie_arrivals.movie_id) AS is_new
    FROM movie_arrivals
)
SELECT batch_no,
       count(*) AS rows_read,
       count(movie_id) FILTER (is_new) AS inserted_keyed,
       count(*) - count(movie_id) AS inserted_keyless,
       rows_read - inserted_keyed - inserted_keyless AS skipped,
       ((SELECT count(*) FROM movies) + sum(rows_read - skipped) OVER (ORDER BY batch_no))::BIGINT AS table_rows
FROM judged
GROUP BY batch_no
