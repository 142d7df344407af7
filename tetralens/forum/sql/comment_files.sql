-- The staged comment files; elements is null unless the file is one JSON array.
SELECT
    path,
    CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\[') THEN content END::JSON
        AS elements
FROM stage_files
WHERE starts_with(path, 'comments/')
