SELECT avg(if(accepted_answer_id IS NULL, 0, 100)) FILTER (post_type_id = 1) AS accepted_answer_pct
FROM posts
