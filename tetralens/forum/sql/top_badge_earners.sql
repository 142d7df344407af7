SELECT user_id, count(*) AS badge_count
FROM badges
GROUP BY ALL
ORDER BY badge_count DESC, user_id NULLS LAST
LIMIT 10
