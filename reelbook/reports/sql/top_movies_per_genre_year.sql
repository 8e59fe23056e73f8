WITH tagged AS (
    SELECT DISTINCT *
    FROM (SELECT id, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM movies)
    WHERE genre != ''
)
SELECT genre, release_year,
       row_number() OVER (PARTITION BY genre, release_year ORDER BY revenue - budget DESC, id)::INTEGER AS place,
       id, title, revenue - budget AS profit
FROM movies
JOIN tagged USING (id)
WHERE budget > 0 AND revenue > 0 AND release_year IS NOT NULL
QUALIFY place <= 3
