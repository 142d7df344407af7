WITH staged AS (SELECT feed, f FROM {{forum/staged_records}} WHERE reason IS NULL),
records (feed, kind, id, time, loaded) AS (
    SELECT 'posts', post_type_id, post_id, creation_date, true FROM posts
    UNION ALL
    SELECT 'post_history', post_history_type_id, post_history_id, creation_date, true
    FROM post_history
    UNION ALL SELECT 'votes', NULL, vote_id, creation_date, true FROM votes
    UNION ALL SELECT 'badges', NULL, badge_id, date, true FROM badges
    UNION ALL SELECT 'users', NULL, user_id, creation_date, true FROM forum_users
    UNION ALL
    SELECT
        feed,
        try_cast(f[2] AS BIGINT),
        f[1]::BIGINT,
        try_cast(f[CASE feed WHEN 'posts' THEN 3 WHEN 'users' THEN 5 ELSE 4 END] AS TIMESTAMP),
        false
    FROM staged
),
events AS (
    SELECT
        CASE
            WHEN feed = 'posts' AND kind = 1 THEN 'question'
            WHEN feed = 'posts' AND kind = 2 THEN 'answer'
            WHEN feed = 'post_history' AND kind IN (4, 5, 6) THEN 'edit'
            WHEN feed = 'votes' THEN 'vote'
            WHEN feed = 'badges' THEN 'badge'
            WHEN feed = 'users' THEN 'signup'
        END AS activity,
        min(time::DATE) FILTER (WHERE loaded) AS date_before,
        min(time::DATE) AS date_after
    FROM records
    WHERE activity IS NOT NULL AND id IS NOT NULL
    GROUP BY activity, id
)
SELECT
    activity,
    activity_date,
    count(*) FILTER (WHERE moment = 'date_before') AS events_before,
    count(*) FILTER (WHERE moment = 'date_after') AS events_after,
    (sum(events_after) OVER (PARTITION BY activity ORDER BY activity_date))::BIGINT AS running_total
FROM (UNPIVOT events ON date_before, date_after INTO NAME moment VALUE activity_date)
GROUP BY activity, activity_date
