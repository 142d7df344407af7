WITH weeks AS {{causal/market_weeks}},
changes AS (
    SELECT cbsa_code, post.event_week, post.y - pre.y AS change
    FROM weeks AS post
    JOIN weeks AS pre USING (cbsa_code)
    WHERE pre.week_num = post.week_num - 1
        AND post.week_num = (SELECT max(event_week) FROM weeks WHERE cbsa_code = 16980)
),
estimates AS (
    SELECT
        cbsa_code,
        cbsa_code = 16980 AS is_treated,
        change - (SELECT change FROM changes WHERE cbsa_code = 18140) AS estimate
    FROM changes
    WHERE cbsa_code = 16980 OR (event_week IS NULL AND cbsa_code != 18140)
)
SELECT *, cume_dist() OVER (ORDER BY abs(estimate) DESC) AS tail_share
FROM estimates
WHERE estimate IS NOT NULL
