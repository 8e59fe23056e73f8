SELECT id, movie_id, title, release_date, vote_average, popularity
FROM movies
WHERE release_year >= 2020
ORDER BY release_date DESC NULLS FIRST, id
LIMIT 40
