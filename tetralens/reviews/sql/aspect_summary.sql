SELECT restaurant, sum(columns('_mentions$'))::BIGINT
FROM {{reviews/review_aspect_counts}}
WHERE restaurant IS NOT NULL
GROUP BY restaurant
