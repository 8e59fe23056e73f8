SELECT m.id, title, r.key_value AS rating_category, b.key_value AS budget_category
FROM movies m
JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
JOIN movie_keyvalue b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
WHERE release_year >= 2018
ORDER BY vote_average DESC NULLS FIRST, m.id, rating_category NULLS LAST, budget_category NULLS LAST
LIMIT 200
