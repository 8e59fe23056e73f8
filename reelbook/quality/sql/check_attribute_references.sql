WITH attribute_rows AS (
    SELECT 'movie_keyvalue' AS table_name, id AS row_id, movie_id, key_name FROM movie_keyvalue
    UNION
    SELECT 'attribute_feed', entry_id, movie_id, key_name FROM attribute_feed
)
SELECT *
FROM attribute_rows
ANTI JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL
