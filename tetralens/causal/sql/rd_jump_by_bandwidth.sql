WITH bandwidths (h) AS (VALUES (1), (2), (3), (5), (10)),
centred AS (
    SELECT
        *,
        1 - abs(margin) / h AS w,
        sum(w * margin) OVER side / sum(w) OVER side AS mean_x,
        sum(w * tip_pct) OVER side / sum(w) OVER side AS mean_y
    FROM bandwidths
    JOIN {{causal/rd_margin_means}} ON abs(margin) < h
    WINDOW side AS (PARTITION BY h, margin >= 0)
),
lines AS (
    SELECT
        h,
        margin >= 0 AS above,
        count(*) AS n,
        sum(w * (margin - mean_x) * (tip_pct - mean_y)) / sum(w * (margin - mean_x) ** 2) AS slope,
        if(n > 1, any_value(mean_y) - slope * any_value(mean_x), NULL) AS intercept
    FROM centred
    GROUP BY h, above
)
SELECT
    h,
    coalesce(max(n) FILTER (NOT above), 0) AS n_left,
    coalesce(max(n) FILTER (above), 0) AS n_right,
    max(intercept) FILTER (NOT above) AS left_limit,
    max(intercept) FILTER (above) AS right_limit,
    right_limit - left_limit AS estimate
FROM bandwidths
LEFT JOIN lines USING (h)
GROUP BY h
