-- The comments stand in for the reviews table, which the sentiment statement reads.
WITH reviews AS MATERIALIZED (
    SELECT row_number() OVER () AS review_id, post_id, text AS review
    FROM (SELECT DISTINCT * FROM {{plans/structured_comments}} WHERE post_id IS NOT NULL)
)
SELECT
    post_id,
    count(*) AS comment_count,
    avg(compound_score) AS avg_score,
    count(*) FILTER (compound_score <= -0.05) AS negative_comments,
    EXISTS (FROM votes WHERE votes.post_id = scored.post_id AND vote_type_id IN (4, 12)) AS flagged
FROM {{reviews/scored_reviews}} AS scored
GROUP BY post_id
