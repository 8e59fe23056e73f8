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
       count(*) FILTER (r.key_value = 'average') AS average_movies,
       round((sum(budget) * 1000)::HUGEINT // (count(budget) * 1000000) / 10) / 100 AS avg_budget_millions,
       round((sum(revenue) * 1000)::HUGEINT // (count(revenue) * 1000000) / 10) / 100 AS avg_revenue_millions,
       round((sum(runtime) * 1000)::HUGEINT // count(runtime) / 10) / 100 AS avg_runtime,
       round((sum(popularity) * 1000)::HUGEINT // count(popularity) / 10) / 100 AS avg_popularity,
       round((sum(revenue - budget) * 1000)::HUGEINT // 1000000 / 10) / 100 AS total_profit_millions
FROM items m
LEFT JOIN movie_keyvalue r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
GROUP BY genre
HAVING count(*) >= 20
ORDER BY avg_rating DESC NULLS FIRST, total_movies DESC, genre
LIMIT 25
