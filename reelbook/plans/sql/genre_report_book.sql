-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH items AS (
    SELECT *, trim(unnest(string_split(genres, ',')), ' ') AS genre
    FROM movies
    WHERE genres != '' AND budget > 0 AND revenue > 0 AND release_year >= 2000
)
SELECT genre,
       count(*) AS total_movies,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       count(*) FILTER (r.key_value = 'excellent') AS excellent_movies,
       count(*) FILTER (r.key_value = 'good') AS good_movies,
       round((sum(budget) * 1000)::HUGEINT // count(budget) / 10) / 100 AS avg_budget,
       round((sum(revenue) * 1000)::HUGEINT // count(revenue) / 10) / 100 AS avg_revenue,
       sum(revenue - budget)::DECIMAL(38, 0) AS total_profit
FROM items m
LEFT JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
GROUP BY genre
HAVING count(*) >= 10
ORDER BY avg_rating DESC NULLS FIRST, total_movies DESC, genre
LIMIT 20
