WITH members AS (
    SELECT
        regexp_extract((v -> 'comment_id')::VARCHAR, '^"?(-?\d+)"?$', 1) AS comment_id,
        regexp_extract(v ->> 'creation_date', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?$')
            AS created,
        regexp_extract((v -> 'post_id')::VARCHAR, '^"?(-?\d+)"?$', 1) AS post_id,
        regexp_extract((v -> 'score')::VARCHAR, '^"?(-?\d+)"?$', 1) AS score,
        CASE WHEN json_type(v, '$.text') = 'VARCHAR' THEN v ->> 'text' END AS text,
        regexp_extract((v -> 'user_id')::VARCHAR, '^"?(-?\d+)"?$', 1) AS user_id
    FROM {{forum/comment_elements}}
)
SELECT
    try_cast(comment_id AS BIGINT) AS comment_id,
    try_cast(created AS TIMESTAMP) AS creation_date,
    try_cast(post_id AS BIGINT) AS post_id,
    try_cast(score AS BIGINT) AS score,
    text,
    try_cast(user_id AS BIGINT) AS user_id
FROM members
