-- The density test without its p-value, for which DuckDB has no function.
WITH fares AS (SELECT fare FROM tips WHERE isfinite(fare)),
bins AS (
    SELECT
        (bin + 0.5) / 4 - 5 AS x,
        1 - abs(x) / 5 AS w,
        (SELECT count(*) FROM fares) AS n,
        (SELECT count(*) FROM fares WHERE fare >= 10 + bin / 4 AND fare < 10.25 + bin / 4) AS rides
    FROM range(40) AS numbers (bin)
),
sides AS (
    SELECT
        x > 0 AS above,
        n,
        sum(rides)::BIGINT AS rides,
        (sum(w * y) * sum(w * x * x) - sum(w * x) * sum(w * x * y))
            / (sum(w) * sum(w * x * x) - sum(w * x) ** 2) AS density
    FROM (SELECT *, rides / (0.25 * n) AS y FROM bins)
    GROUP BY ALL
)
SELECT
    l.n AS ride_count,
    l.rides AS n_left,
    r.rides AS n_right,
    l.density AS density_left,
    r.density AS density_right,
    ln(r.density / l.density) AS log_ratio,
    sqrt(4.8 / (5 * l.n) * (1 / l.density + 1 / r.density)) AS std_error,
    log_ratio / std_error AS z_value
FROM sides AS l, sides AS r
WHERE r.above AND NOT l.above
