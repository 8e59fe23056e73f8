-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH voted AS (
    SELECT *, round((sum(vote_average) OVER () * 1000)::HUGEINT // count(*) OVER () / 10)::HUGEINT AS prior_points
    FROM movies
    WHERE vote_count > 0 AND vote_average IS NOT NULL
)
SELECT id, movie_id, title, vote_average, vote_count,
       round(((vote_average * 1000)::HUGEINT * vote_count + prior_points * 1000) // (vote_count::BIGINT + 100) / 10)
           / 100 AS weighted_rating
FROM voted
ORDER BY weighted_rating DESC, vote_count DESC, id
LIMIT 50
