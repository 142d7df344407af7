WITH loaded AS MATERIALIZED (SELECT feed, f FROM {{forum/staged_records}} WHERE reason IS NULL),
new_posts AS MATERIALIZED {{plans/load_posts_csv}},
new_votes AS MATERIALIZED {{plans/load_votes_pipe}},
new_badges AS MATERIALIZED {{plans/load_badges_decoded}},
new_questions AS (FROM new_posts WHERE post_type_id = 1),
new_users AS MATERIALIZED (
    SELECT f[1] AS id, f[5]::TIMESTAMP AS joined, f[6]::TIMESTAMP AS seen
    FROM loaded
    WHERE feed = 'users'
)
SELECT
    (SELECT min(creation_date) FROM new_posts) AS first_post_date,
    (SELECT max(creation_date) FROM new_posts) AS recent_post_date,
    (SELECT count(*) FROM new_users) AS num_users,
    (SELECT avg(if(year(seen) >= 2023, 100, 0)) FROM new_users WHERE id IS NOT NULL)
        AS recent_access_percentage,
    (SELECT avg(if(accepted_answer_id IS NULL, 0, 100)) FROM new_questions) AS accepted_answer_pct,
    (SELECT avg(if(answer_count = 0, 100, 0)) FROM new_questions) AS no_answer_pct,
    (SELECT count(DISTINCT post_id) FROM new_votes WHERE vote_type_id IN (4, 12)) AS distinct_posts,
    (SELECT count(*) FROM new_badges WHERE class = 'Gold') AS gold_badges,
    (SELECT count(*) FROM new_users WHERE year(seen) - year(joined) >= 7) AS veteran_users
