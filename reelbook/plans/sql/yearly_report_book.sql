-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT release_year,
       count(*) AS total_movies,
       avg(vote_average) AS avg_rating,
       avg(budget) AS avg_budget,
       avg(revenue) AS avg_revenue,
       sum(revenue)::DECIMAL(38, 0) AS total_revenue,
       avg(runtime) AS avg_runtime,
       count(*) FILTER (vote_average > 7) AS high_rated_movies,
       round((sum(revenue - budget) * 1000)::HUGEINT // count(*) / 10) / 100 AS avg_profit
FROM movies
WHERE budget > 0 AND revenue > 0 AND release_year BETWEEN 2010 AND 2023
GROUP BY release_year
ORDER BY release_year DESC
