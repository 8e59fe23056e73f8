-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH items AS (
    SELECT *, trim(unnest(string_split(production_companies, ',')), ' ') AS company
    FROM movies
    WHERE production_companies != '' AND budget > 0 AND revenue > 0 AND release_year >= 2010
)
SELECT company,
       count(*) AS movie_count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       sum(revenue)::DECIMAL(38, 0) AS total_revenue,
       round((sum(budget) * 1000)::HUGEINT // count(budget) / 10) / 100 AS avg_budget,
       sum(revenue - budget)::DECIMAL(38, 0) AS total_profit,
       round((sum(revenue - budget) * 1000)::HUGEINT // count(*) / 10) / 100 AS avg_profit_per_movie
FROM items
GROUP BY company
HAVING count(*) >= 5
ORDER BY sum(revenue) DESC, company
LIMIT 15
