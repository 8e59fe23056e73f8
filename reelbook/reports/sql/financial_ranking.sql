-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
SELECT id, movie_id, title, budget, revenue, revenue - budget AS profit,
       round(revenue * 1000::HUGEINT // budget / 10) / 100 AS roi,
       release_year,
       CASE WHEN revenue > 3 * budget::HUGEINT THEN 'blockbuster'
            WHEN revenue > 2 * budget::HUGEINT THEN 'very_successful'
            WHEN revenue > budget THEN 'successful'
            ELSE 'unsuccessful' END AS success_category
FROM movies
WHERE budget > 1000000 AND revenue > 0
ORDER BY profit DESC, id
LIMIT 60
