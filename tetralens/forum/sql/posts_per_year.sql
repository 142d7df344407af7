SELECT year(creation_date)::INTEGER AS year, count(post_id) AS post_count
FROM posts
GROUP BY ALL
