WITH checked AS (
    SELECT key_name, key_value, coalesce(key_type, 'string') AS key_type,
           CASE key_type
               WHEN 'number' THEN regexp_full_match(key_value, '-?[0-9]+(\.[0-9]+)?')
               WHEN 'boolean' THEN lower(key_value) IN ('true', 'false')
               WHEN 'date' THEN regexp_full_match(key_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND coalesce(try_cast(key_value AS DATE) >= DATE '0001-01-01', false)
               ELSE true END AS fits
    FROM movie_keyvalue
)
SELECT key_name, key_type,
       count(*) AS row_count,
       count(*) FILTER (key_value IS NULL) AS null_values,
       count(key_value) FILTER (NOT fits) AS invalid_values,
       avg(try_cast(key_value AS DOUBLE)) FILTER (fits AND key_type = 'number') AS mean_number,
       avg((lower(key_value) = 'true')::INTEGER) FILTER (fits AND key_type = 'boolean') AS true_share,
       min(try_cast(key_value AS DATE)) FILTER (fits AND key_type = 'date') AS first_date,
       max(try_cast(key_value AS DATE)) FILTER (fits AND key_type = 'date') AS last_date
FROM checked
GROUP BY key_name, key_type
