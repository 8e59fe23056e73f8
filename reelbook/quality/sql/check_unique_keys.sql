WITH keys (check_name, key_id, key_name) AS (
    SELECT 'movies.id', id, NULL FROM movies
    UNION ALL SELECT 'movies.movie_id', movie_id, NULL FROM movies
    UNION ALL SELECT 'movie_keyvalue.id', id, NULL FROM movie_keyvalue
    UNION ALL SELECT 'movie_arrivals.movie_id', movie_id, NULL FROM movie_arrivals
    UNION ALL SELECT 'movie_keyvalue.label', movie_id, key_name FROM movie_keyvalue
              WHERE key_name IN ('rating_category', 'runtime_category', 'budget_category')
)
SELECT check_name, key_id, key_name, count(*) AS occurrences
FROM keys
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
