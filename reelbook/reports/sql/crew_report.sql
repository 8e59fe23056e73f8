-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH items AS (
    SELECT id, vote_average, budget, revenue, crew_role, trim(unnest(string_split(people, ',')), ' ') AS person
    FROM movies UNPIVOT (people FOR crew_role IN (writer, producers, music_composer, director_of_photography))
    WHERE budget > 0 AND revenue > 0 AND release_year >= 2010
)
SELECT crew_role,
       person,
       count(*) AS movie_count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       round((sum(revenue - budget) * 1000)::HUGEINT // 1000000 / 10) / 100 AS total_profit_millions
FROM (SELECT DISTINCT * FROM items WHERE person != '')
GROUP BY crew_role, person
HAVING count(*) >= 5
