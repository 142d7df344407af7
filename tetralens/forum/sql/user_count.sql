SELECT count(*) AS num_users FROM forum_users
