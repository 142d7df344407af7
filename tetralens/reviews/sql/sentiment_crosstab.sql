SELECT
    restaurant,
    count(*) FILTER (sentiment_category = 'Negative') AS negative,
    count(*) FILTER (sentiment_category = 'Neutral') AS neutral,
    count(*) FILTER (sentiment_category = 'Positive') AS positive
FROM {{reviews/scored_reviews}}
WHERE restaurant IS NOT NULL
GROUP BY restaurant
