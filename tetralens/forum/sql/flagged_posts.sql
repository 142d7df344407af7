SELECT count(DISTINCT post_id) FILTER (vote_type_id IN (4, 12)) AS distinct_posts FROM votes
