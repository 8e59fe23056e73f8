SELECT id, movie_id, title, budget, revenue, revenue - budget AS profit
FROM movies
WHERE budget > 100000000
ORDER BY budget DESC, id
LIMIT 25
