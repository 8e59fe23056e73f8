SELECT id, movie_id, title, vote_average, overview
FROM movies
WHERE vote_average > 6
  AND regexp_matches(translate(concat(title, ' ', overview), 'ACDEINORTUV', 'acdeinortuv'), 'action|adventure')
ORDER BY vote_average DESC, id
LIMIT 75
