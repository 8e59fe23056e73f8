SELECT m.id, movie_id, title, release_year, count(*) AS matching_rows
FROM movies m
JOIN movie_keyvalue USING (movie_id)
WHERE (key_name = 'rating_category' AND key_value IN ('good', 'excellent'))
   OR (key_name = 'runtime_category' AND key_value IN ('standard', 'long'))
   OR (key_name = 'viewer_tag' AND key_value IS NOT NULL)
GROUP BY ALL
HAVING count(DISTINCT key_name) = 3
