WITH weeks AS {{causal/market_weeks}},
studies AS (
    SELECT DISTINCT cbsa_code AS market, event_week AS e, unnest([cbsa_code, 18140]) AS member
    FROM weeks
    WHERE event_week IS NOT NULL AND cbsa_code != 18140
),
cells AS (
    SELECT
        market,
        e,
        if(member = market, 1, -1) * if(week_num = e, 1, -1) AS contrast,
        count(y) AS n,
        avg(y) AS mean,
        var_pop(y) * count(y) AS sse,
        max(y) FILTER (week_num IN (e - 1, e)) AS near_event
    FROM studies
    JOIN weeks ON cbsa_code = member
    GROUP BY market, e, member, contrast
)
SELECT
    market AS cbsa_code,
    e AS event_week,
    if(count(near_event) = 4, sum(contrast * near_event), NULL) AS simple_estimate,
    if(count(mean) = 4 AND sum(n) > 4, sum(contrast * mean), NULL) AS regression_estimate,
    if(count(mean) = 4 AND sum(n) > 4, sqrt(sum(sse) / (sum(n) - 4) * sum(1 / n)), NULL)
        AS std_error,
    sum(n)::BIGINT AS n_obs
FROM cells
GROUP BY market, e
