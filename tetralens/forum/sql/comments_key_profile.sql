WITH members AS (
    SELECT path, v, unnest(json_keys(v)) AS json_key FROM {{forum/comment_elements}}
)
SELECT
    json_key,
    CASE json_type(v, '$."' || json_key || '"')
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    count(*) AS element_count,
    count(DISTINCT path) AS file_count,
    json_key IN ('comment_id', 'creation_date', 'post_id', 'score', 'text', 'user_id') AS in_view
FROM members
GROUP BY 1, 2
