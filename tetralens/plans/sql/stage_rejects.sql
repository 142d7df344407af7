SELECT path, record_no, reason, field_no::INTEGER AS field_no
FROM {{forum/staged_records}}
WHERE reason IS NOT NULL
UNION ALL
SELECT path, 0, 'bad_json', NULL
FROM {{forum/comment_files}}
WHERE elements IS NULL
