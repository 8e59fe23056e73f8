SELECT id, movie_id, title, vote_average, budget, revenue
FROM movies
WHERE release_year = 2020
ORDER BY vote_average DESC NULLS FIRST, id
LIMIT 30
