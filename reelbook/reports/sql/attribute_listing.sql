SELECT title, key_name, key_value
FROM movies
JOIN movie_keyvalue USING (movie_id)
WHERE release_year = 2020 AND key_name IN ('rating_category', 'budget_category')
