WITH documents AS (
    SELECT review_id FROM {{reviews/review_sentiment}} WHERE sentiment_category = 'Positive'
)
SELECT review_id, term, count(*)::INTEGER AS term_count
FROM documents
JOIN {{reviews/review_tokens}} USING (review_id)
WHERE length(term) > 1
GROUP BY review_id, term
QUALIFY count(*) OVER (PARTITION BY term) BETWEEN 2 AND 0.95 * (SELECT count(*) FROM documents)
