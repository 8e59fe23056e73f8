SELECT m.id, m.movie_id, title, vote_average, budget, r.key_value AS rating_category, b.key_value AS budget_category
FROM movies m
LEFT JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
LEFT JOIN movie_keyvalue b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
WHERE vote_average > 7
ORDER BY vote_average DESC, m.id, rating_category NULLS LAST, budget_category NULLS LAST
LIMIT 100
