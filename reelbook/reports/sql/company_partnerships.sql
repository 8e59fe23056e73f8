-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH credits AS (
    SELECT DISTINCT *
    FROM (SELECT id, trim(unnest(string_split(production_companies, ',')), ' ') AS company FROM movies)
    WHERE company != ''
)
SELECT a.company AS company_a,
       b.company AS company_b,
       count(*) AS movie_count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       round((sum(revenue - budget) * 1000)::HUGEINT // 1000000 / 10) / 100 AS total_profit_millions
FROM movies
JOIN credits a USING (id)
JOIN credits b USING (id)
WHERE a.company < b.company AND budget > 0 AND revenue > 0
GROUP BY company_a, company_b
HAVING count(*) >= 3
