SELECT table_name, slice_value,
       count(*) AS row_count, count(movie_id) AS keyed_rows, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'movies' AS table_name, release_year::VARCHAR AS slice_value, movie_id, id FROM movies
    UNION ALL
    SELECT 'movie_keyvalue', key_name, movie_id, id FROM movie_keyvalue
)
GROUP BY ALL
