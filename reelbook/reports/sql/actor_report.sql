-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH items AS (
    SELECT *, trim(unnest(string_split(star1 || ',' || star2 || ',' || star3 || ',' || star4, ',')), ' ') AS actor
    FROM movies
    WHERE budget > 0 AND revenue > 0 AND release_year >= 2010
)
SELECT actor,
       count(*) AS movie_count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       round((sum(budget) * 1000)::HUGEINT // (count(budget) * 1000000) / 10) / 100 AS avg_budget_millions,
       round((sum(revenue) * 1000)::HUGEINT // (count(revenue) * 1000000) / 10) / 100 AS avg_revenue_millions,
       round((sum(revenue - budget) * 1000)::HUGEINT // 1000000 / 10) / 100 AS total_profit_millions
FROM items
WHERE actor != ''
GROUP BY actor
HAVING count(*) >= 5
ORDER BY total_profit_millions DESC, actor
LIMIT 30
