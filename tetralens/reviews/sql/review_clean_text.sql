SELECT
    review_id,
    count(place)::INTEGER AS token_count,
    coalesce(string_agg(term, ' ' ORDER BY place), '') AS clean_review
FROM reviews
LEFT JOIN {{reviews/review_tokens}} USING (review_id)
GROUP BY review_id
