SELECT min(creation_date) AS first_post_date, max(creation_date) AS recent_post_date FROM posts
