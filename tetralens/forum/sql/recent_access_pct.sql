SELECT avg(if(year(last_access_date) >= 2023, 100, 0)) AS recent_access_percentage
FROM forum_users
WHERE user_id IS NOT NULL
