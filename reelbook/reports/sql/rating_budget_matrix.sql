SELECT r.key_value AS rating_category,
       b.key_value AS budget_category,
       count(*) AS movie_count,
       avg(vote_average) AS avg_rating,
       avg(budget) AS avg_budget
FROM movies m
JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
JOIN movie_keyvalue b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
WHERE budget > 0
GROUP BY ALL
ORDER BY movie_count DESC, rating_category, budget_category
