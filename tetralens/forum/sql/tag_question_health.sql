WITH tagged AS (
    SELECT *, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag_name
    FROM posts
    WHERE post_type_id = 1 AND post_id IS NOT NULL
),
listed AS MATERIALIZED {{plans/load_tags_tab}}
SELECT
    tag_name,
    min(tag_id) AS tag_id,
    count(DISTINCT post_id) AS questions,
    100 * count(DISTINCT post_id) FILTER (accepted_answer_id IS NOT NULL) / questions
        AS accepted_answer_pct,
    100 * count(DISTINCT post_id) FILTER (answer_count = 0) / questions AS no_answer_pct
FROM tagged
LEFT JOIN listed USING (tag_name)
GROUP BY tag_name
