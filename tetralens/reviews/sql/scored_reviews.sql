SELECT * FROM reviews JOIN {{reviews/review_sentiment}} USING (review_id)
