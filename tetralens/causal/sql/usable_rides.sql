SELECT fare, fare - 15 AS margin, tip / fare AS y
FROM tips
WHERE isfinite(tip) AND isfinite(fare) AND fare != 0
