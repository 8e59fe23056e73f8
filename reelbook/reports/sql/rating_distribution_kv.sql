SELECT r.key_value AS category, count(*) AS count, avg(vote_average) AS avg_rating
FROM movies m
JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
WHERE release_year >= 2015
GROUP BY category
ORDER BY count DESC, category
