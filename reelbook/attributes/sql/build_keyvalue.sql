WITH labelled AS (
    SELECT DISTINCT ON (movie_id) movie_id,
           CASE WHEN vote_average >= 8 THEN 'excellent'
                WHEN vote_average >= 7 THEN 'good'
                WHEN vote_average >= 6 THEN 'average'
                WHEN vote_average >= 5 THEN 'below_average'
                WHEN vote_average < 5 THEN 'poor' END AS rating_category,
           CASE WHEN runtime >= 180 THEN 'very_long'
                WHEN runtime >= 120 THEN 'long'
                WHEN runtime >= 90 THEN 'standard'
                WHEN runtime >= 60 THEN 'short'
                WHEN runtime < 60 THEN 'very_short' END AS runtime_category,
           CASE WHEN budget >= 100000000 THEN 'blockbuster'
                WHEN budget >= 50000000 THEN 'big_budget'
                WHEN budget >= 10000000 THEN 'medium_budget'
                WHEN budget >= 1000000 THEN 'low_budget'
                WHEN budget > 0 THEN 'micro_budget' END AS budget_category
    FROM movies
    WHERE movie_id IS NOT NULL
    ORDER BY id
),
due AS (FROM labelled UNPIVOT (key_value FOR key_name IN (rating_category, runtime_category, budget_category)))
SELECT movie_id, key_name, key_value, 'string' AS key_type
FROM due
