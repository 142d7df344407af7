SELECT
    restaurant,
    count(*) AS review_count,
    avg(compound_score::DECIMAL(5, 4)) AS avg_score,
    rank() OVER (ORDER BY round(avg_score, 9) DESC) AS score_rank
FROM {{reviews/scored_reviews}}
WHERE restaurant IS NOT NULL
GROUP BY restaurant
