WITH feeds AS (
    SELECT unnest(
        ['badges', 'comments', 'post_history', 'post_links', 'posts', 'tags', 'users', 'votes']
    ) AS feed
),
loaded AS (
    SELECT feed, f FROM {{forum/staged_records}} WHERE reason IS NULL AND feed != 'badges'
    UNION ALL
    SELECT 'badges', list_value(unpack(columns(*)::VARCHAR)) FROM {{plans/load_badges_decoded}}
    UNION ALL
    SELECT 'comments', list_value(unpack(columns(*)::VARCHAR)) FROM {{plans/structured_comments}}
)
SELECT
    if(feed = 'comments', 'comments_json', feed) AS table_name,
    (SELECT count(*) FROM stage_files WHERE starts_with(path, feed || '/')) AS file_count,
    count(f) AS loaded_rows,
    (SELECT count(*) FROM {{plans/stage_rejects}} WHERE starts_with(path, feed || '/')) AS rejected,
    count(DISTINCT f[1]::BIGINT) AS distinct_ids,
    coalesce(sum(len(f) - list_count(f)), 0)::BIGINT AS null_cells
FROM feeds
LEFT JOIN loaded USING (feed)
GROUP BY feed
