"""DuckDB SQL reference implementations of the exactly specified columns of the corpus queries. Not built to scale."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

LICENSE_PHRASES = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (SELECT row_no, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM texts),
phrases AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER onward AS two, two || ' ' || lead(word, 2) OVER onward AS three,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM words
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts)
LEFT JOIN (SELECT * FROM phrases WHERE label IS NOT NULL) USING (row_no)
GROUP BY row_no, doc_id, n_words
"""
