SELECT title,
       CASE WHEN vote_average >= 8 THEN 'excellent'
            WHEN vote_average >= 7 THEN 'good'
            ELSE 'average' END AS rating_category,
       CASE WHEN budget >= 100000000 THEN 'blockbuster'
            WHEN budget >= 50000000 THEN 'big_budget'
            ELSE 'low_budget' END AS budget_category
FROM movies
WHERE release_year = 2020
