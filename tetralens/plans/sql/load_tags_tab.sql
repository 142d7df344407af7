SELECT
    f[1]::BIGINT AS tag_id,
    f[2] AS tag_name,
    f[3]::BIGINT AS count,
    f[4]::BIGINT AS excerpt_post_id,
    f[5]::BIGINT AS wiki_post_id
FROM {{forum/staged_records}}
WHERE feed = 'tags' AND reason IS NULL
