SELECT
    floor(margin)::BIGINT AS margin_r,
    count(*) AS ride_count,
    avg(y) AS tip_pct,
    stddev_samp(y) / sqrt(count(*)) AS std_error
FROM {{causal/usable_rides}}
WHERE margin >= -9 AND margin < 10
GROUP BY ALL
