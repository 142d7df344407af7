WITH revisions AS (
    SELECT *, row_number() OVER (
        PARTITION BY post_id ORDER BY creation_date, post_history_id NULLS FIRST, text NULLS FIRST
    ) AS place
    FROM post_history
    WHERE post_history_type_id BETWEEN 1 AND 6 AND post_id IS NOT NULL AND creation_date IS NOT NULL
)
SELECT
    post_id,
    last(text ORDER BY place) FILTER (post_history_type_id IN (1, 4)) AS title,
    last(text ORDER BY place) FILTER (post_history_type_id IN (2, 5)) AS body,
    last(text ORDER BY place) FILTER (post_history_type_id IN (3, 6)) AS tags,
    count(DISTINCT post_history_id) AS revisions,
    max(creation_date) AS last_revised
FROM revisions
GROUP BY post_id
