WITH RECURSIVE pointers AS (
    SELECT
        post_id,
        first(related_post_id ORDER BY creation_date DESC NULLS LAST, related_post_id) AS points_to
    FROM post_links
    WHERE link_type_id = 3 AND post_id != related_post_id
    GROUP BY post_id
),
-- Walking backwards from the roots never enters a ring.
resolved (post_id, root_post_id, hops) AS (
    SELECT post_id, points_to, 1::BIGINT
    FROM pointers
    WHERE points_to NOT IN (SELECT post_id FROM pointers)
    UNION ALL
    SELECT pointers.post_id, root_post_id, hops + 1
    FROM resolved
    JOIN pointers ON points_to = resolved.post_id
)
SELECT * FROM pointers LEFT JOIN resolved USING (post_id)
