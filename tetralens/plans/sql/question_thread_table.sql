WITH questions AS (
    SELECT DISTINCT post_id AS question_id FROM posts WHERE post_type_id = 1 AND post_id IS NOT NULL
),
replies AS (
    SELECT
        post_id,
        min(parent_id) AS thread,
        (SELECT count(DISTINCT vote_id) FILTER (WHERE vote_type_id = 2)
              - count(DISTINCT vote_id) FILTER (WHERE vote_type_id = 3)
         FROM votes WHERE votes.post_id = posts.post_id) AS balance
    FROM posts
    WHERE post_type_id = 2 AND post_id NOT IN (FROM questions)
    GROUP BY post_id
),
members (post_id, thread) AS (
    SELECT question_id, question_id FROM questions UNION ALL SELECT post_id, thread FROM replies
),
remarks AS (FROM {{plans/structured_comments}} JOIN members USING (post_id)),
ballots AS (FROM votes JOIN members USING (post_id)),
changes AS (FROM post_history JOIN members USING (post_id) WHERE post_history_type_id IN (4, 5, 6)),
people AS (
    SELECT thread, owner_user_id AS user_id FROM posts JOIN members USING (post_id)
    UNION SELECT thread, user_id FROM remarks
    UNION SELECT thread, user_id FROM changes
)
SELECT
    question_id,
    (SELECT count(*) FROM replies WHERE thread = question_id) AS answers,
    (SELECT count(DISTINCT comment_id) FROM remarks WHERE thread = question_id) AS comments,
    (SELECT count(DISTINCT vote_id) FROM ballots WHERE thread = question_id AND vote_type_id = 2)
        AS up_votes,
    (SELECT count(DISTINCT vote_id) FROM ballots WHERE thread = question_id AND vote_type_id = 3)
        AS down_votes,
    (SELECT count(DISTINCT post_history_id) FROM changes WHERE thread = question_id) AS edits,
    (SELECT count(user_id) FROM people WHERE thread = question_id) AS participants,
    (SELECT count(DISTINCT post_id) FROM post_links
     WHERE related_post_id = question_id AND post_id != related_post_id) AS linked_from,
    (SELECT first(post_id ORDER BY balance DESC, post_id) FROM replies WHERE thread = question_id)
        AS top_answer_id
FROM questions
