SELECT CASE WHEN vote_average >= 8 THEN 'excellent'
            WHEN vote_average >= 7 THEN 'good'
            WHEN vote_average >= 6 THEN 'average'
            WHEN vote_average >= 5 THEN 'below_average'
            ELSE 'poor' END AS category,
       count(*) AS count,
       avg(vote_average) AS avg_rating
FROM movies
WHERE release_year >= 2015
GROUP BY category
ORDER BY count DESC, category
