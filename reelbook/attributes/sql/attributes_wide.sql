SELECT m.id, m.movie_id, title,
       first(key_value ORDER BY created_at DESC NULLS LAST, k.id DESC)
           FILTER (key_name = 'rating_category') AS rating_category,
       first(key_value ORDER BY created_at DESC NULLS LAST, k.id DESC)
           FILTER (key_name = 'runtime_category') AS runtime_category,
       first(key_value ORDER BY created_at DESC NULLS LAST, k.id DESC)
           FILTER (key_name = 'budget_category') AS budget_category,
       first(key_value ORDER BY created_at DESC NULLS LAST, k.id DESC)
           FILTER (key_name = 'age_band') AS age_band,
       coalesce(list_sort(list_distinct(list(key_value) FILTER (key_name = 'viewer_tag'))), []) AS viewer_tags,
       count(k.id) AS attribute_rows
FROM movies m
LEFT JOIN movie_keyvalue k ON k.movie_id = m.movie_id
GROUP BY ALL
