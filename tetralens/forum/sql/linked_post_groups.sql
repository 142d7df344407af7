WITH RECURSIVE edges (a, b) AS (
    SELECT post_id, related_post_id FROM post_links WHERE post_id != related_post_id
    UNION
    SELECT related_post_id, post_id FROM post_links WHERE post_id != related_post_id
),
-- Only a post below all its neighbours can be the least of its group.
reached (post_id, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = post_id WHERE b > origin
)
SELECT post_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY post_id
