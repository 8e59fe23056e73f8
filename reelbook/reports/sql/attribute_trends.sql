-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT release_year,
       key_name,
       key_value,
       count(*) AS count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating
FROM movies
JOIN movie_keyvalue USING (movie_id)
WHERE release_year BETWEEN 2015 AND 2023
GROUP BY ALL
HAVING count(*) >= 10
ORDER BY release_year, key_name, count DESC, key_value
