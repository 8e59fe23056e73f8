-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH items AS (
    SELECT *, trim(unnest(string_split(production_companies, ',')), ' ') AS company
    FROM movies
    WHERE production_companies != '' AND budget > 0 AND revenue > 0 AND release_year >= 2010
)
SELECT company,
       count(*) AS movie_count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       round((sum(revenue) * 1000)::HUGEINT // 1000000 / 10) / 100 AS total_revenue_millions,
       round((sum(budget) * 1000)::HUGEINT // (count(budget) * 1000000) / 10) / 100 AS avg_budget_millions,
       round((sum(revenue - budget) * 1000)::HUGEINT // 1000000 / 10) / 100 AS total_profit_millions,
       round((sum(revenue - budget) * 1000)::HUGEINT // (count(*) * 1000000) / 10) / 100
           AS avg_profit_per_movie_millions,
       round((sum(popularity) * 1000)::HUGEINT // count(popularity) / 10) / 100 AS avg_popularity
FROM items
GROUP BY company
HAVING count(*) >= 10
ORDER BY sum(revenue) DESC, company
LIMIT 20
