WITH facts AS (
    SELECT owner_user_id AS user_id, post_id, post_type_id, creation_date FROM posts
    UNION ALL BY NAME
    SELECT user_id, post_id, post_history_id, post_history_type_id, creation_date FROM post_history
    UNION ALL BY NAME
    SELECT user_id, badge_id, class_code FROM badges
)
SELECT
    user_id,
    count(DISTINCT post_id) FILTER (post_type_id = 1) AS questions,
    count(DISTINCT post_id) FILTER (post_type_id = 2) AS answers,
    count(DISTINCT post_history_id) FILTER (post_history_type_id IN (4, 5, 6)) AS edits,
    count(DISTINCT post_id) FILTER (post_history_type_id IN (4, 5, 6)) AS posts_edited,
    count(DISTINCT badge_id) FILTER (class_code = 1) AS gold,
    count(DISTINCT badge_id) FILTER (class_code = 2) AS silver,
    count(DISTINCT badge_id) FILTER (class_code = 3) AS bronze,
    min(facts.creation_date) AS first_action,
    max(facts.creation_date) AS last_action
FROM forum_users
LEFT JOIN facts USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
