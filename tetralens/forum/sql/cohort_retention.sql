WITH members AS (
    SELECT
        year(min(creation_date)) AS cohort_year,
        greatest(year(max(last_access_date)) - cohort_year, 0) AS tenure
    FROM forum_users
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING count(creation_date) > 0 AND count(last_access_date) > 0
),
steps AS (
    SELECT cohort_year, unnest(range(max(tenure) + 1)) AS years_since
    FROM members
    GROUP BY cohort_year
)
SELECT
    cohort_year::INTEGER AS cohort_year,
    years_since::INTEGER AS years_since,
    count(*) AS cohort_users,
    count(*) FILTER (tenure >= years_since) AS retained_users,
    100 * retained_users / cohort_users AS retained_pct
FROM steps
JOIN members USING (cohort_year)
GROUP BY 1, 2
