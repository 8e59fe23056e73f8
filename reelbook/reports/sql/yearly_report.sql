-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT release_year,
       count(*) AS total_movies,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       round((sum(budget) * 1000)::HUGEINT // count(budget) / 10) / 100 AS avg_budget,
       round((sum(revenue) * 1000)::HUGEINT // count(revenue) / 10) / 100 AS avg_revenue,
       sum(revenue)::DECIMAL(38, 0) AS total_revenue,
       round((sum(runtime) * 1000)::HUGEINT // count(runtime) / 10) / 100 AS avg_runtime,
       count(*) FILTER (vote_average > 7) AS high_rated_movies,
       count(*) FILTER (vote_average > 8) AS excellent_movies,
       round((sum(revenue - budget) * 1000)::HUGEINT // count(*) / 10) / 100 AS avg_profit,
       round((sum(popularity) * 1000)::HUGEINT // count(popularity) / 10) / 100 AS avg_popularity
FROM movies
WHERE budget > 0 AND revenue > 0 AND release_year BETWEEN 2000 AND 2023
GROUP BY release_year
ORDER BY release_year DESC
