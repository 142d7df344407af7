SELECT
    side,
    count(margin_r) AS point_count,
    if(count(DISTINCT margin_r) > 1, regr_slope(tip_pct, margin_r), NULL) AS slope,
    if(count(DISTINCT margin_r) > 1, regr_intercept(tip_pct, margin_r), NULL) AS intercept
FROM (VALUES ('below'), ('above')) AS sides (side)
LEFT JOIN {{causal/rd_binned_points}} ON side = if(margin_r < 0, 'below', 'above')
GROUP BY side
