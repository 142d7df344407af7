SELECT
    restaurant,
    row_number() OVER (
        PARTITION BY restaurant ORDER BY count(DISTINCT review_id) DESC, term
    )::INTEGER AS term_rank,
    term,
    count(DISTINCT review_id) AS review_count
FROM {{reviews/scored_reviews}}
JOIN {{reviews/review_tokens}} USING (review_id)
WHERE restaurant IS NOT NULL AND sentiment_category = 'Negative' AND length(term) > 1
GROUP BY restaurant, term
QUALIFY term_rank <= 8
