SELECT id, movie_id, title, vote_average, vote_count, release_year
FROM movies
WHERE vote_average > 8
ORDER BY vote_average DESC, vote_count DESC NULLS FIRST, id
LIMIT 50
