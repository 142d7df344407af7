WITH mentioning AS (
    SELECT *, avg(compound_score) OVER (PARTITION BY business_aspect) AS market
    FROM {{reviews/review_aspects}}
    JOIN {{reviews/review_sentiment}} USING (review_id)
    WHERE mentions > 0
)
SELECT
    restaurant,
    business_aspect,
    count(*) AS review_count,
    count(*) FILTER (sentiment_category = 'Negative') AS negative_reviews,
    avg(compound_score) AS avg_score,
    any_value(market) AS market_score
FROM mentioning
GROUP BY ALL
