SELECT year(creation_date)::INTEGER AS year, count(user_id) AS user_count
FROM forum_users
GROUP BY ALL
