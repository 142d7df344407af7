WITH listed AS (
    SELECT sample_id, quality, list_value(*columns(* EXCLUDE (sample_id, quality))) AS measured
    FROM wine
)
SELECT
    sample_id,
    CASE
        WHEN len(list_filter(measured, lambda x: isfinite(x))) < len(measured) THEN 'bad_feature'
        WHEN quality IS NULL THEN 'unlabelled'
        WHEN quality NOT IN (0, 1) THEN 'bad_label'
        ELSE 'usable'
    END AS status,
    if(status = 'bad_feature', NULL, measured) AS features,
    if(status = 'usable', quality, NULL) AS label
FROM listed
