SELECT
    bin::INTEGER AS bin_no,
    -15 + 45 * bin / 61 AS bin_low,
    -15 + 45 * (bin + 1) / 61 AS bin_high,
    (
        SELECT count(*)
        FROM tips
        WHERE fare - 15 >= bin_low AND (fare - 15 < bin_high OR (bin = 60 AND fare - 15 = 30))
    ) AS ride_count
FROM range(61) AS bins (bin)
