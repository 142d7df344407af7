SELECT actual, predicted, count(sample_id) AS sample_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
LEFT JOIN wine
    ON isfinite(alcohol) AND actual = quality AND predicted = if(alcohol / 21 > 0.5, 1, 0)
GROUP BY ALL
