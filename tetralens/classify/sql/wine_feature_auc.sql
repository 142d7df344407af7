-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY measured)
            + (count(*) OVER (PARTITION BY feature, measured) - 1) / 2 AS mid_rank
    FROM (UNPIVOT wine ON columns(* EXCLUDE (sample_id, quality)) INTO NAME feature VALUE measured)
    WHERE quality IN (0, 1) AND isfinite(measured)
)
SELECT
    feature,
    count(*) FILTER (quality = 1) AS positives,
    count(*) FILTER (quality = 0) AS negatives,
    (sum(mid_rank * quality) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
