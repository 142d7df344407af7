SELECT
    review_id,
    restaurant,
    unnest(['Service / Logistics', 'Food Quality / Menu', 'Value / Price']) AS business_aspect,
    unnest([service_mentions, food_mentions, value_mentions]) AS mentions
FROM {{reviews/review_aspect_counts}}
WHERE restaurant IS NOT NULL
