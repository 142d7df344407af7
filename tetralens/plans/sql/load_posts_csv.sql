SELECT
    f[1]::BIGINT AS post_id,
    f[2]::BIGINT AS post_type_id,
    f[3]::TIMESTAMP AS creation_date,
    f[4]::BIGINT AS score,
    f[5]::BIGINT AS view_count,
    f[6] AS title,
    f[7] AS body,
    f[8]::BIGINT AS owner_user_id,
    f[9]::BIGINT AS last_editor_user_id,
    f[10]::TIMESTAMP AS last_edit_date,
    f[11]::TIMESTAMP AS last_activity_date,
    f[12] AS tags,
    f[13]::BIGINT AS answer_count,
    f[14]::BIGINT AS comment_count,
    f[15]::BIGINT AS accepted_answer_id,
    f[16]::BIGINT AS parent_id,
    f[17]::TIMESTAMP AS closed_date
FROM {{forum/staged_records}}
WHERE feed = 'posts' AND reason IS NULL
