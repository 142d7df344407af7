SELECT DISTINCT display_name, reputation
FROM forum_users
ORDER BY reputation DESC NULLS LAST, display_name NULLS LAST
LIMIT 5
