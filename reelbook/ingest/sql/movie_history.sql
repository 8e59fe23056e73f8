WITH states AS (
    SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY id) = 1
    UNION ALL BY NAME
    SELECT * FROM movie_arrivals
    QUALIFY row_number() OVER (PARTITION BY movie_id, exported_at ORDER BY arrival_no DESC) = 1
),
changes AS (
    SELECT movie_id, arrival_no, exported_at,
           struct_pack(title, vote_average, vote_count, status, release_date, revenue, runtime, genres, popularity,
                       budget, production_companies, release_year) AS state
    FROM states
    WHERE movie_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_id ORDER BY exported_at NULLS FIRST)
)
SELECT movie_id, row_number() OVER in_time AS version_no, arrival_no, exported_at AS valid_from,
       lead(exported_at) OVER in_time AS valid_to, state.*
FROM changes
WINDOW in_time AS (PARTITION BY movie_id ORDER BY exported_at NULLS FIRST)
