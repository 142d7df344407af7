SELECT
    cbsa_code,
    week_num,
    if(cbsa_code = 16980, 'treated', 'control') AS arm,
    y AS log_spend,
    week_num IS NOT DISTINCT FROM max(event_week) FILTER (cbsa_code = 16980) OVER ()
        AS is_event_week
FROM {{causal/market_weeks}}
WHERE cbsa_code IN (16980, 18140)
