WITH weeks AS (FROM {{causal/market_weeks}} WHERE y IS NOT NULL),
changes AS (
    SELECT later.event_week, base.week_num AS base_week, later.week_num, later.y - base.y AS change
    FROM weeks AS base
    JOIN weeks AS later USING (cbsa_code)
    WHERE base.week_num != later.week_num
),
usual AS (
    SELECT base_week, week_num, avg(change) AS usual_change
    FROM changes
    WHERE event_week IS NULL
    GROUP BY ALL
)
SELECT
    week_num - event_week AS relative_week,
    count(*) AS market_count,
    avg(change - usual_change) AS effect,
    stddev_samp(change - usual_change) / sqrt(count(*)) AS std_error
FROM changes
JOIN usual USING (base_week, week_num)
WHERE base_week = event_week - 1
GROUP BY ALL
