SELECT
    f[1]::BIGINT AS vote_id,
    f[2]::BIGINT AS post_id,
    f[3]::BIGINT AS vote_type_id,
    f[4]::DATE AS creation_date
FROM {{forum/staged_records}}
WHERE feed = 'votes' AND reason IS NULL
