WITH texts AS (
    SELECT review_id, [t FOR t IN string_split(clean_review, ' ') IF length(t) > 1] AS terms
    FROM {{reviews/review_clean_text}}
    JOIN {{reviews/scored_reviews}} USING (review_id)
    WHERE sentiment_category = 'Positive'
),
pairs AS (
    SELECT
        terms[place] AS first_term,
        terms[place + 1] AS second_term,
        count(DISTINCT review_id) AS doc_count,
        count(*) AS pair_count
    FROM texts, unnest(range(1, len(terms))) AS places (place)
    GROUP BY ALL
)
SELECT
    *,
    round(log2(
        pair_count * sum(pair_count) OVER ()
        / sum(pair_count) OVER (PARTITION BY first_term)
        / sum(pair_count) OVER (PARTITION BY second_term)
    ), 6) AS pmi
FROM pairs
QUALIFY doc_count >= 2
