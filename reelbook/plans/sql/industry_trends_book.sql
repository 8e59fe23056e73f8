-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT release_year,
       count(*) AS total_movies,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       count(*) FILTER (r.key_value = 'excellent') AS excellent_count,
       count(*) FILTER (r.key_value = 'good') AS good_count,
       round((sum(budget) * 1000)::HUGEINT // count(budget) / 10) / 100 AS avg_budget,
       count(*) FILTER (b.key_value = 'blockbuster') AS blockbuster_count,
       count(*) FILTER (b.key_value = 'big_budget') AS big_budget_count,
       round((sum(runtime) * 1000)::HUGEINT // count(runtime) / 10) / 100 AS avg_runtime,
       count(*) FILTER (t.key_value = 'long') AS long_movies,
       count(*) FILTER (t.key_value = 'very_long') AS very_long_movies,
       round((sum(revenue - budget) * 1000)::HUGEINT // 1000000 / 10) / 100 AS total_profit_millions,
       round(sum(revenue * 1e12::HUGEINT // budget + 1) // count(*) // 1000000000 / 10) / 100 AS avg_roi
FROM movies m
LEFT JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
LEFT JOIN movie_keyvalue b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
LEFT JOIN movie_keyvalue t ON t.movie_id = m.movie_id AND t.key_name = 'runtime_category'
WHERE budget > 0 AND revenue > 0 AND release_year BETWEEN 2000 AND 2023
GROUP BY release_year
ORDER BY release_year
