WITH cells AS (
    FROM raw_movies UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
marked AS (
    SELECT row_no, column_name, CASE WHEN cell_text NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
        '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN cell_text END AS cell_text
    FROM cells
),
spelled AS (
    SELECT *,
           regexp_full_match(cell_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number,
           CASE WHEN is_number THEN try_cast(trim(cell_text) AS DECIMAL(38, 18)) END AS number
    FROM marked
),
judged AS (
    SELECT *,
           CASE WHEN column_name = 'vote_average' THEN abs(round(number, 1)) < 100
                WHEN column_name = 'popularity' THEN abs(round(number, 3)) < 10000000
                WHEN column_name IN ('movie_id', 'revenue', 'budget') THEN try_cast(round(number) AS BIGINT) IS NOT NULL
                ELSE try_cast(round(number) AS INTEGER) IS NOT NULL END AS fits,
           CASE WHEN column_name NOT IN ('movie_id', 'vote_average', 'vote_count', 'revenue', 'runtime',
                                         'popularity', 'budget', 'release_year') THEN NULL
                WHEN cell_text IS NULL OR fits OR regexp_full_match(cell_text, '(?i) *[+-]?inf(inity)? *') THEN NULL
                WHEN is_number THEN 'out_of_range'
                ELSE 'not_a_number' END AS problem
    FROM spelled
),
valid AS (
    SELECT row_no, map(list(column_name), list(cell_text)) AS texts, map(list(column_name), list(number)) AS numbers
    FROM judged
    GROUP BY row_no
    HAVING count(problem) = 0
)
SELECT row_no,
       round(numbers['movie_id'])::BIGINT AS movie_id,
       texts['title'][:1000] AS title,
       round(numbers['vote_average'], 1)::DECIMAL(3, 1) AS vote_average,
       round(numbers['vote_count'])::INT AS vote_count,
       texts['status'] AS status,
       try_cast(regexp_extract(regexp_replace(texts['release_date'], '^0000', ''),
                               '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]|$)', 1) AS DATE) AS release_date,
       round(numbers['revenue'])::BIGINT AS revenue,
       round(numbers['runtime'])::INT AS runtime,
       coalesce(lower(texts['adult']) = 'true', false) AS adult,
       texts['genres'] AS genres,
       texts['overview_sentiment'] AS overview_sentiment,
       texts['cast_members'] AS cast_members,
       texts['crew_members'] AS crew_members,
       texts['genres_list'] AS genres_list,
       texts['keywords'] AS keywords,
       texts['director_of_photography'] AS director_of_photography,
       texts['producers'] AS producers,
       texts['music_composer'] AS music_composer,
       texts['star1'] AS star1,
       texts['star2'] AS star2,
       texts['star3'] AS star3,
       texts['star4'] AS star4,
       texts['writer'] AS writer,
       texts['original_language'] AS original_language,
       texts['original_title'][:1000] AS original_title,
       round(numbers['popularity'], 3)::DECIMAL(10, 3) AS popularity,
       round(numbers['budget'])::BIGINT AS budget,
       texts['tagline'][:1000] AS tagline,
       texts['production_companies'] AS production_companies,
       texts['production_countries'] AS production_countries,
       texts['spoken_languages'] AS spoken_languages,
       texts['homepage'] AS homepage,
       texts['imdb_id'] AS imdb_id,
       texts['tmdb_id'] AS tmdb_id,
       coalesce(lower(texts['video']) = 'true', false) AS video,
       texts['poster_path'] AS poster_path,
       texts['backdrop_path'] AS backdrop_path,
       round(numbers['release_year'])::INT AS release_year,
       texts['collection_name'] AS collection_name,
       texts['collection_id'] AS collection_id,
       texts['genres_id'] AS genres_id,
       texts['original_language_code'] AS original_language_code,
       texts['overview'][:1000] AS overview,
       texts['all_combined_keywords'] AS all_combined_keywords
FROM valid
