SELECT entry_id, 'key_name' AS column_name, key_value, edited_at FROM attribute_feed WHERE key_name IS NULL
UNION
SELECT entry_id, 'movie_id', key_value, edited_at FROM attribute_feed WHERE movie_id IS NULL
