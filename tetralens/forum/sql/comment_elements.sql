SELECT path, unnest(json_extract(elements, '$[*]')) AS v
FROM {{forum/comment_files}}
