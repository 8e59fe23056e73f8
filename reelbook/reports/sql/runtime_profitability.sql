SELECT m.id, m.movie_id, title, runtime, budget, revenue, t.key_value AS runtime_category,
       CASE WHEN revenue > 2 * budget::HUGEINT THEN 'highly_profitable'
            WHEN revenue > budget THEN 'profitable'
            ELSE 'not_profitable' END AS profitability
FROM movies m
LEFT JOIN movie_keyvalue t ON t.movie_id = m.movie_id AND t.key_name = 'runtime_category'
WHERE budget > 0 AND revenue > 0 AND release_year >= 2010
ORDER BY revenue - budget DESC, m.id, runtime_category NULLS LAST
LIMIT 50
