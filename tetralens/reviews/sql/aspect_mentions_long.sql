SELECT restaurant, business_aspect, sum(mentions)::BIGINT AS total_mentions
FROM {{reviews/review_aspects}}
GROUP BY ALL
