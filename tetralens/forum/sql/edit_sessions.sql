WITH instants AS (
    SELECT DISTINCT user_id, creation_date FROM post_history
),
pauses AS (
    SELECT *, lag(creation_date) OVER (PARTITION BY user_id ORDER BY creation_date) AS previous
    FROM instants
),
sessions AS (
    SELECT *, count(*) FILTER (creation_date > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY creation_date) AS session_no
    FROM pauses
)
SELECT
    user_id,
    min(creation_date) AS session_start,
    max(creation_date) AS session_end,
    count(DISTINCT post_history_id) AS actions,
    count(DISTINCT post_id) AS posts_touched
FROM post_history
JOIN sessions USING (user_id, creation_date)
GROUP BY user_id, session_no
