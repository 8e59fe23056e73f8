SELECT m.id, title, r.key_value AS rating_category
FROM movies m
JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
WHERE release_year = 2020
ORDER BY vote_average DESC NULLS FIRST, m.id, rating_category NULLS LAST
LIMIT 100
