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
)
SELECT row_no, column_name, cell_text, problem
FROM judged
WHERE problem IS NOT NULL
