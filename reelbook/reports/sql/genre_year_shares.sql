WITH tagged AS (
    SELECT DISTINCT *
    FROM (SELECT id, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM movies)
    WHERE genre != ''
),
counts AS (
    SELECT genre, release_year, count(*) AS movies
    FROM movies
    JOIN tagged USING (id)
    WHERE release_year BETWEEN 2000 AND 2023
    GROUP BY ALL
),
series AS (SELECT genre, unnest(range(2000, 2024))::INTEGER AS release_year FROM (SELECT DISTINCT genre FROM counts))
SELECT genre, release_year,
       coalesce(counts.movies, 0) AS movie_count,
       movie_count / year_movies AS year_share,
       movie_count - lag(movie_count) OVER (PARTITION BY genre ORDER BY release_year) AS count_change
FROM series
LEFT JOIN counts USING (genre, release_year)
LEFT JOIN (SELECT release_year, count(*) AS year_movies FROM movies GROUP BY ALL) USING (release_year)
