-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT key_name,
       key_value,
       count(*) AS count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       round((sum(budget) * 1000)::HUGEINT // (count(budget) * 1000000) / 10) / 100 AS avg_budget_millions,
       round((sum(revenue) * 1000)::HUGEINT // (count(revenue) * 1000000) / 10) / 100 AS avg_revenue_millions
FROM movies
JOIN movie_keyvalue USING (movie_id)
WHERE budget > 0 AND revenue > 0
GROUP BY ALL
ORDER BY key_name, count DESC, key_value
