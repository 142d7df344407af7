SELECT
    review_id,
    coalesce(string_agg(word, ' ' ORDER BY place), '') AS tokenized,
    coalesce(string_agg(word, ' ' ORDER BY place) FILTER (term != ''), '') AS without_stopwords,
    coalesce(string_agg(term, ' ' ORDER BY place), '') AS lemmatized
FROM reviews
LEFT JOIN {{reviews/review_tokens}} USING (review_id)
GROUP BY review_id
