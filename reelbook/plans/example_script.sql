-- An example for `python -m reelbook sql`, in Spark SQL. The tables are `movies` and `movie_keyvalue`.

-- Later statements can use a view. An amount of 0 means unknown.
CREATE OR REPLACE TEMPORARY VIEW financed_movies AS
SELECT *, CAST(revenue AS DECIMAL(19, 0)) - budget AS profit
FROM movies
WHERE budget > 0 AND revenue > 0;

-- Which film series earn the most?
SELECT collection_name, count(*) AS movie_count, sum(profit) AS total_profit
FROM financed_movies
WHERE collection_name != ''
GROUP BY collection_name
ORDER BY total_profit DESC, collection_name;

-- How has each country's output developed? A list becomes rows through explode(split(...)); trim afterwards.
SELECT trim(item) AS country, release_year DIV 10 * 10 AS decade, count(*) AS movie_count
FROM movies
LATERAL VIEW explode(split(production_countries, ',')) AS item
WHERE trim(item) != ''
GROUP BY ALL
ORDER BY country, decade NULLS LAST;

-- Does the age band matter for profit? A key can repeat for a movie, so reduce the attributes before the join.
WITH bands AS (
    SELECT movie_id, max_by(key_value, id) AS age_band
    FROM movie_keyvalue
    WHERE key_name = 'age_band'
    GROUP BY movie_id
),
outcomes AS (
    SELECT movie_id, count(*) AS movie_count, count_if(profit > 0) AS profitable
    FROM financed_movies
    GROUP BY movie_id
)
SELECT age_band, sum(movie_count) AS movie_count, sum(profitable) / sum(movie_count) AS profitable_share
FROM outcomes JOIN bands USING (movie_id)
GROUP BY age_band
ORDER BY profitable_share DESC NULLS FIRST;
