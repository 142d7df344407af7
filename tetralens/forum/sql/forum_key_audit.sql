WITH all_rows (table_name, id, whole_row) AS (
    SELECT 'forum_users', user_id, to_json(t)::VARCHAR FROM forum_users AS t
    UNION ALL SELECT 'posts', post_id, to_json(t)::VARCHAR FROM posts AS t
    UNION ALL SELECT 'post_history', post_history_id, to_json(t)::VARCHAR FROM post_history AS t
    UNION ALL SELECT 'post_links', post_link_id, to_json(t)::VARCHAR FROM post_links AS t
    UNION ALL SELECT 'votes', vote_id, to_json(t)::VARCHAR FROM votes AS t
    UNION ALL SELECT 'badges', badge_id, to_json(t)::VARCHAR FROM badges AS t
),
versioned AS (
    SELECT *, count(DISTINCT whole_row) OVER (PARTITION BY table_name, id) AS versions FROM all_rows
)
SELECT
    table_name,
    count(*) AS row_count,
    count(*) - count(id) AS null_ids,
    count(DISTINCT id) AS distinct_ids,
    count(*) - count(DISTINCT whole_row) AS repeated_rows,
    count(DISTINCT id) FILTER (versions > 1) AS conflicting_ids
FROM versioned
GROUP BY ALL
