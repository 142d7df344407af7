WITH steps AS (
    SELECT alcohol / volatile_acidity AS threshold, sum(quality) AS pos, sum(1 - quality) AS neg
    FROM wine
    WHERE quality IN (0, 1)
        AND isfinite(alcohol) AND isfinite(volatile_acidity) AND volatile_acidity > 0
    GROUP BY ALL
),
points AS (
    SELECT sum(pos) OVER falling::BIGINT AS tp, sum(neg) OVER falling::BIGINT AS fp, threshold
    FROM steps
    WINDOW falling AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
        OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER falling
    UNION ALL
    SELECT 0, 0, NULL
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM points
