-- One row per token; term is its clean form, and null for a stop word.
WITH tokens AS (
    SELECT review_id, place, word
    FROM reviews,
    unnest(regexp_extract_all(
        regexp_replace(lower(review), '[^\p{L}\p{N}_\s\v\x85\p{Z}]', '', 'g'), '[\p{L}\p{N}_]+'
    )) WITH ORDINALITY AS cut (word, place)
)
SELECT review_id, place, word, if(
    is_stopword
        OR word IN ('poke', 'bowl', 'food', 'restaurant', 'aloha', 'paradise', 'island', 'fresh'),
    NULL,
    coalesce(lemma, word)
) AS term
FROM tokens
LEFT JOIN word_list USING (word)
