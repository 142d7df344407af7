SELECT row_number() OVER (ORDER BY review_id) AS complaint_no, review_id, review
FROM {{reviews/scored_reviews}}
WHERE restaurant = 'Aloha Bowl' AND sentiment_category = 'Negative'
