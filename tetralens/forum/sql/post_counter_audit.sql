SELECT *
FROM (
    SELECT
        post_id,
        max(score) AS stored_score,
        (
            SELECT count(DISTINCT vote_id) FILTER (vote_type_id = 2)
                - count(DISTINCT vote_id) FILTER (vote_type_id = 3)
            FROM votes
            WHERE votes.post_id = post.post_id
        ) AS vote_score,
        max(answer_count) AS stored_answers,
        (
            SELECT count(DISTINCT answer.post_id)
            FROM posts AS answer
            WHERE answer.post_type_id = 2 AND answer.parent_id = post.post_id
        ) AS found_answers
    FROM posts AS post
    WHERE post_id IS NOT NULL
    GROUP BY post_id
)
WHERE stored_score != vote_score OR stored_answers != found_answers
