SELECT post_id, title, count(post_history_id) AS update_count
FROM posts
JOIN post_history USING (post_id)
WHERE title IS NOT NULL
GROUP BY ALL
ORDER BY update_count DESC, post_id, title
LIMIT 50
