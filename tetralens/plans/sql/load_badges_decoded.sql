SELECT
    f[1]::BIGINT AS badge_id,
    f[2]::BIGINT AS user_id,
    f[3] AS name,
    f[4]::TIMESTAMP AS date,
    CASE f[5]::BIGINT
        WHEN 1 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Bronze' ELSE 'Unknown'
    END AS class
FROM {{forum/staged_records}}
WHERE feed = 'badges' AND reason IS NULL
