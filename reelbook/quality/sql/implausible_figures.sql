SELECT id, movie_id, title, 'negative_amount' AS rule FROM movies WHERE budget < 0 OR revenue < 0
UNION ALL
SELECT id, movie_id, title, 'tiny_budget' AS rule FROM movies WHERE budget BETWEEN 1 AND 9999
UNION ALL
SELECT id, movie_id, title, 'rating_out_of_range' AS rule FROM movies WHERE vote_average NOT BETWEEN 0 AND 10
UNION ALL
SELECT id, movie_id, title, 'rating_without_votes' AS rule FROM movies WHERE vote_average > 0 AND vote_count = 0
UNION ALL
SELECT id, movie_id, title, 'runtime_out_of_range' AS rule FROM movies WHERE runtime NOT BETWEEN 0 AND 600
UNION ALL
SELECT id, movie_id, title, 'year_differs_from_date' AS rule FROM movies WHERE release_year != year(release_date)
UNION ALL
SELECT id, movie_id, title, 'revenue_before_release' AS rule FROM movies WHERE revenue > 0 AND status != 'Released'
