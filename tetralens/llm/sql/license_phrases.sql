WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
phrases AS (
    SELECT
        doc_id,
        place,
        word || ' ' || lead(word) OVER onward AS two_words,
        two_words || ' ' || lead(word, 2) OVER onward AS three_words,
        CASE
            WHEN two_words = 'cc by' THEN 'cc-by'
            WHEN three_words = 'general public license' THEN 'gpl'
            WHEN three_words = 'all rights reserved' THEN 'reserved'
        END AS label
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN phrases USING (doc_id)
GROUP BY doc_id, n_words
