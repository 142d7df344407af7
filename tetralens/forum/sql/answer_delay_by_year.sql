WITH asked AS (
    SELECT post_id AS question_id, min(creation_date) AS asked_at
    FROM posts
    WHERE post_type_id = 1 AND post_id IS NOT NULL AND creation_date IS NOT NULL
    GROUP BY ALL
),
delays AS (
    SELECT asked_at, (epoch_us(min(creation_date)) - epoch_us(asked_at)) / 60e6 AS delay
    FROM asked
    LEFT JOIN posts ON post_type_id = 2 AND parent_id = question_id AND creation_date >= asked_at
    GROUP BY question_id, asked_at
)
SELECT
    year(asked_at)::INTEGER AS year,
    count(*) AS questions,
    count(delay) AS answered,
    quantile_cont(delay, 0.5) AS median_minutes,
    quantile_cont(delay, 0.9) AS p90_minutes
FROM delays
GROUP BY ALL
