WITH spelled AS (
    SELECT row_no, release_date AS date_text,
           [
               regexp_extract(release_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})($|[ T])', 1),
               regexp_extract(release_date, '^[0-9]{4}$') || '-01-01',
               slashed[7:10] || '-' || slashed[4:5] || '-' || slashed[1:2],
               slashed[7:10] || '-' || slashed[1:2] || '-' || slashed[4:5]
           ] AS forms
    FROM (SELECT *, regexp_extract(release_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AS slashed FROM raw_movies)
),
days AS (
    SELECT *, [CASE WHEN length(form) = 10 AND form >= '0001' THEN try_cast(form AS DATE) END FOR form IN forms] AS day
    FROM spelled
),
ordered AS (SELECT *, CASE WHEN count(day[3]) OVER () > count(day[4]) OVER () THEN 3 ELSE 4 END AS slash FROM days)
SELECT row_no, date_text,
       CASE WHEN coalesce(date_text, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
                     '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'missing'
            WHEN day[1] IS NOT NULL THEN 'iso'
            WHEN day[2] IS NOT NULL THEN 'year_only'
            WHEN day[slash] IS NULL THEN 'unreadable'
            WHEN slash = 3 THEN 'day_first'
            ELSE 'month_first' END AS date_form,
       coalesce(day[1], day[2], day[slash]) AS release_date
FROM ordered
