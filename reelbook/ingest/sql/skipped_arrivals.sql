WITH kept AS (
    SELECT DISTINCT ON (movie_id) *
    FROM (SELECT * FROM movies UNION ALL BY NAME SELECT * FROM movie_arrivals)
    ORDER BY id NULLS LAST, arrival_no
)
SELECT a.arrival_no, a.movie_id,
       CASE WHEN kept.id IS NULL THEN 'repeated' ELSE 'stored' END AS reason,
       list_sort(list_distinct([
           CASE WHEN a.title IS DISTINCT FROM kept.title THEN 'title' END,
           CASE WHEN a.vote_average IS DISTINCT FROM kept.vote_average THEN 'vote_average' END,
           CASE WHEN a.vote_count IS DISTINCT FROM kept.vote_count THEN 'vote_count' END,
           CASE WHEN a.status IS DISTINCT FROM kept.status THEN 'status' END,
           CASE WHEN a.release_date IS DISTINCT FROM kept.release_date THEN 'release_date' END,
           CASE WHEN a.revenue IS DISTINCT FROM kept.revenue THEN 'revenue' END,
           CASE WHEN a.runtime IS DISTINCT FROM kept.runtime THEN 'runtime' END,
           CASE WHEN a.genres IS DISTINCT FROM kept.genres THEN 'genres' END,
           CASE WHEN a.popularity IS DISTINCT FROM kept.popularity THEN 'popularity' END,
           CASE WHEN a.budget IS DISTINCT FROM kept.budget THEN 'budget' END,
           CASE WHEN a.production_companies IS DISTINCT FROM kept.production_companies THEN 'production_companies' END,
           CASE WHEN a.release_year IS DISTINCT FROM kept.release_year THEN 'release_year' END
       ])) AS differing_columns
FROM movie_arrivals a
JOIN kept USING (movie_id)
WHERE a.arrival_no IS DISTINCT FROM kept.arrival_no
