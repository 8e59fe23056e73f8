SELECT movie_id, key_name, key_value, coalesce(key_type, 'string') AS key_type, edited_at, entry_id,
       count(*) OVER (PARTITION BY movie_id, key_name) AS edit_count
FROM (SELECT DISTINCT * FROM attribute_feed)
WHERE movie_id IS NOT NULL AND key_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, key_name ORDER BY edited_at DESC, entry_id DESC) = 1
