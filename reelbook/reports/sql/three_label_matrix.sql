-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT r.key_value AS rating_category,
       b.key_value AS budget_category,
       t.key_value AS runtime_category,
       count(*) AS movie_count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       round((sum(budget) * 1000)::HUGEINT // count(budget) / 10) / 100 AS avg_budget
FROM movies m
JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
JOIN movie_keyvalue b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
JOIN movie_keyvalue t ON t.movie_id = m.movie_id AND t.key_name = 'runtime_category'
WHERE budget > 0
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY movie_count DESC, rating_category, budget_category, runtime_category
