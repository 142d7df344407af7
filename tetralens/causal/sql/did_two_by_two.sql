WITH pair AS (
    SELECT *, max(week_num) FILTER (is_event_week) OVER () AS e FROM {{causal/did_trends}}
)
SELECT
    max(e) AS event_week,
    max(log_spend) FILTER (arm = 'treated' AND week_num = e - 1) AS treated_pre,
    max(log_spend) FILTER (arm = 'treated' AND week_num = e) AS treated_post,
    max(log_spend) FILTER (arm = 'control' AND week_num = e - 1) AS control_pre,
    max(log_spend) FILTER (arm = 'control' AND week_num = e) AS control_post,
    (treated_post - treated_pre) - (control_post - control_pre) AS simple_estimate
FROM pair
