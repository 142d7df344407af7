-- The keywords of the service, food and value aspects.
SELECT
    review_id,
    restaurant,
    count(*) FILTER (
        term IN ('staff', 'friendly', 'wait', 'service', 'time', 'line', 'quick', 'fast', 'slow')
    )::INTEGER AS service_mentions,
    count(*) FILTER (term IN (
        'flavor', 'spicy', 'fresh', 'portion', 'sauce', 'tuna', 'rice', 'delicious', 'sweet'
    ))::INTEGER AS food_mentions,
    count(*) FILTER (
        term IN ('price', 'expensive', 'worth', 'cost', 'deal', 'cheap', 'money')
    )::INTEGER AS value_mentions
FROM reviews
LEFT JOIN {{reviews/review_tokens}} USING (review_id)
GROUP BY review_id, restaurant
