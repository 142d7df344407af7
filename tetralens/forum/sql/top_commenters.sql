SELECT display_name, count(post_history_id) AS comment_count
FROM post_history
JOIN forum_users USING (user_id)
WHERE comment IS NOT NULL
GROUP BY ALL
ORDER BY comment_count DESC, display_name NULLS LAST
LIMIT 10
