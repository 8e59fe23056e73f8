SELECT id, title,
       CASE WHEN vote_average >= 8 THEN 'excellent'
            WHEN vote_average >= 7 THEN 'good'
            WHEN vote_average >= 6 THEN 'average'
            WHEN vote_average >= 5 THEN 'below_average'
            ELSE 'poor' END AS rating_category
FROM movies
WHERE release_year = 2020
ORDER BY vote_average DESC NULLS FIRST, id
LIMIT 100
