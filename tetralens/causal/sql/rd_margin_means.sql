SELECT fare, margin, count(*) AS ride_count, avg(y) AS tip_pct
FROM {{causal/usable_rides}}
GROUP BY ALL
