SELECT
    path,
    nullif(regexp_extract(
        path, '^(posts|post_history|post_links|users|votes|tags|badges|comments)/', 1
    ), '') AS feed,
    strlen(content) AS size_bytes
FROM stage_files
