WITH classed AS (
    SELECT budget, revenue,
           CASE WHEN budget >= 100000000 THEN 'blockbuster'
                WHEN budget >= 50000000 THEN 'big_budget'
                WHEN budget >= 10000000 THEN 'medium_budget'
                WHEN budget >= 1000000 THEN 'low_budget'
                WHEN budget > 0 THEN 'micro_budget' END AS tier,
           CASE WHEN revenue > 3 * budget::HUGEINT THEN 'blockbuster'
                WHEN revenue > 2 * budget::HUGEINT THEN 'very_successful'
                WHEN revenue > budget THEN 'successful'
                ELSE 'unsuccessful' END AS success
    FROM movies
    WHERE budget > 0 AND revenue > 0
)
SELECT coalesce(tier, 'all') AS budget_tier,
       coalesce(success, 'all') AS success_category,
       count(*) AS movie_count,
       sum(revenue - budget)::DECIMAL(38, 0) AS total_profit,
       median(revenue / budget) AS median_roi
FROM classed
GROUP BY CUBE (tier, success)
HAVING count(*) > 0
