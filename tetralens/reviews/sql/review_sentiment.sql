WITH tokens AS (
    SELECT
        review_id,
        place,
        regexp_replace(chunk, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS written,
        lower(written) AS word,
        regexp_matches(written, '\p{Lu}') AND NOT regexp_matches(written, '\p{Ll}') AS shouted
    FROM reviews,
    unnest(regexp_split_to_array(review, '[\s\v\x85\p{Z}]+')) WITH ORDINALITY AS cut (chunk, place)
    WHERE length(written) > 1
),
looked_up AS (
    SELECT *, if(valence IS NULL, {
        'boost': coalesce(boost, 0),
        'factor': if(is_negator OR contains(word, 'n''t'), -0.74, 1)::DOUBLE
    }, NULL) AS modifier
    FROM tokens
    LEFT JOIN word_list USING (word)
),
in_context AS (
    SELECT
        *,
        lag(modifier, 1) OVER reading AS m1,
        lag(modifier, 2) OVER reading AS m2,
        lag(modifier, 3) OVER reading AS m3,
        NOT bool_and(shouted) OVER whole AS some_calm,
        min(place) FILTER (word = 'but') OVER whole AS but_place
    FROM looked_up
    WINDOW whole AS (PARTITION BY review_id), reading AS (PARTITION BY review_id ORDER BY place)
),
valued AS (
    SELECT
        review_id,
        valence + if(shouted AND some_calm, sign(valence) * 0.733, 0) AS v0,
        coalesce((v0 + sign(v0) * m1.boost) * m1.factor, v0) AS v1,
        coalesce((v1 + sign(v1) * m2.boost * 0.95) * m2.factor, v1) AS v2,
        coalesce((v2 + sign(v2) * m3.boost * 0.9) * m3.factor, v2) AS v3,
        v3 * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS v
    FROM in_context
),
summed AS (
    SELECT
        review_id,
        round(sum(v), 9) AS plain,
        len(regexp_extract_all(review, '!')) AS exclamations,
        len(regexp_extract_all(review, '\?')) AS questions,
        plain + sign(plain) * (0.292 * least(exclamations, 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
        ) AS s
    FROM reviews
    LEFT JOIN valued USING (review_id)
    GROUP BY review_id, review
)
SELECT
    review_id,
    coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0 AS compound_score,
    CASE
        WHEN compound_score <= -0.05 THEN 'Negative'
        WHEN compound_score >= 0.05 THEN 'Positive'
        ELSE 'Neutral'
    END AS sentiment_category
FROM summed
