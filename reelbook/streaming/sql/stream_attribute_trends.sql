-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT release_year,
       key_name,
       key_value,
       count(*) AS entry_count,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating
FROM (SELECT DISTINCT * FROM attribute_feed)
JOIN movies USING (movie_id)
WHERE key_name IS NOT NULL AND release_year BETWEEN 2015 AND 2023
GROUP BY ALL
