SELECT name AS badge_name, count(*) AS badge_count
FROM {{forum/gold_badges}}
GROUP BY ALL
