WITH winners AS (
    SELECT *
    FROM movie_arrivals
    QUALIFY movie_id IS NULL OR row_number() OVER (PARTITION BY movie_id ORDER BY exported_at DESC, arrival_no DESC) = 1
),
merged AS (
    SELECT * FROM movies ANTI JOIN winners USING (movie_id)
    UNION ALL BY NAME
    SELECT winners.*, id, star1 FROM winners LEFT JOIN movies USING (movie_id)
)
SELECT id AS stored_id, arrival_no, movie_id, title, vote_average, vote_count, status, release_date, revenue,
       runtime, genres, popularity, budget, production_companies, release_year, star1
FROM merged
