SELECT
    cbsa_code,
    week_num,
    arg_min(concert_week_num, week_num) OVER (PARTITION BY cbsa_code) AS event_week,
    CASE WHEN isfinite(total_spend) AND total_spend > 0 THEN ln(total_spend) END AS y
FROM hotel_spend
