WITH cutoffs (cutoff) AS (VALUES (9), (12), (15), (18), (21), (24)),
rides AS (
    SELECT cutoff, y, fare - cutoff AS x, x >= 0 AS above, 1 - abs(x) / 3 AS w
    FROM cutoffs
    JOIN {{causal/usable_rides}} ON abs(fare - cutoff) < 3
),
centred AS (
    SELECT
        *,
        x - sum(w * x) OVER side / sum(w) OVER side AS dx,
        y - sum(w * y) OVER side / sum(w) OVER side AS dy
    FROM rides
    WINDOW side AS (PARTITION BY cutoff, above)
),
fitted AS (
    SELECT
        *,
        w * (1 / sum(w) OVER side - (x - dx) * dx / sum(w * dx * dx) OVER side) AS a,
        dy - dx * sum(w * dx * dy) OVER side / sum(w * dx * dx) OVER side AS e
    FROM centred
    WINDOW side AS (PARTITION BY cutoff, above)
)
SELECT
    cutoff,
    count(*) FILTER (NOT above) AS n_left,
    count(*) FILTER (above) AS n_right,
    if(
        least(count(DISTINCT x) FILTER (NOT above), count(DISTINCT x) FILTER (above)) > 1,
        sum(if(above, a, -a) * y),
        NULL
    ) AS estimate,
    if(estimate IS NULL, NULL, sqrt(sum((a * e) ** 2))) AS std_error
FROM cutoffs
LEFT JOIN fitted USING (cutoff)
GROUP BY cutoff
