SELECT avg(if(answer_count = 0, 100, 0)) FILTER (post_type_id = 1) AS no_answer_pct
FROM posts
