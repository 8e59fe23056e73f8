-- Fractions are cut to thousandths in integers and then rounded, because avg and / would go through doubles.
WITH latest AS (
    SELECT *
    FROM movie_arrivals
    QUALIFY movie_id IS NULL OR row_number() OVER (PARTITION BY movie_id ORDER BY exported_at DESC, arrival_no DESC) = 1
)
SELECT release_year,
       count(*) AS total_movies,
       round((sum(vote_average) * 1000)::HUGEINT // count(vote_average) / 10) / 100 AS avg_rating,
       sum(revenue)::DECIMAL(38, 0) AS total_revenue,
       sum(revenue - budget)::DECIMAL(38, 0) AS total_profit
FROM latest
WHERE budget > 0 AND revenue > 0 AND release_year BETWEEN 2000 AND 2023
GROUP BY release_year
