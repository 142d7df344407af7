WITH pointers (source_column, id) AS (
    SELECT 'posts.owner_user_id', owner_user_id FROM posts
    UNION ALL SELECT 'posts.last_editor_user_id', last_editor_user_id FROM posts
    UNION ALL SELECT 'post_history.user_id', user_id FROM post_history
    UNION ALL SELECT 'badges.user_id', user_id FROM badges
    UNION ALL SELECT 'posts.parent_id', parent_id FROM posts
    UNION ALL SELECT 'posts.accepted_answer_id', accepted_answer_id FROM posts
    UNION ALL SELECT 'post_history.post_id', post_id FROM post_history
    UNION ALL SELECT 'post_links.post_id', post_id FROM post_links
    UNION ALL SELECT 'post_links.related_post_id', related_post_id FROM post_links
    UNION ALL SELECT 'votes.post_id', post_id FROM votes
),
checked AS (
    SELECT *, coalesce(if(
        ends_with(source_column, 'user_id'),
        id IN (SELECT user_id FROM forum_users),
        id IN (SELECT post_id FROM posts)
    ), false) AS found
    FROM pointers
)
SELECT
    source_column,
    count(*) - count(id) AS null_rows,
    count(id) FILTER (found) AS matched_rows,
    count(id) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT found) AS orphan_ids
FROM checked
GROUP BY ALL
