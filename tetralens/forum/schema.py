"""Schemas and numeric type codes for the forum feeds."""

from tetralens.sources.delimited import FeedLayout

# posts.post_type_id
QUESTION = 1
ANSWER = 2

# post_history.post_history_type_id: (initial value type, edit type) for each field.
REVISION_TYPES = {"title": (1, 4), "body": (2, 5), "tags": (3, 6)}
EDIT_TYPES = tuple(edit_type for _, edit_type in REVISION_TYPES.values())

# votes.vote_type_id
UP_VOTE = 2
DOWN_VOTE = 3
OFFENSIVE_VOTE = 4
SPAM_VOTE = 12
FLAG_VOTES = (OFFENSIVE_VOTE, SPAM_VOTE)

# post_links.link_type_id
DUPLICATE_LINK = 3

# badges.class_code
BADGE_CLASSES = {1: "Gold", 2: "Silver", 3: "Bronze"}
UNKNOWN_BADGE_CLASS = "Unknown"

# Delimited feed layouts, with columns in file order. Each feed loads into a table of the same name.
LAYOUTS = {
    "badges": FeedLayout(
        {
            "badge_id": "bigint",
            "user_id": "bigint",
            "name": "string",
            "date": "timestamp_ntz",
            "class_code": "bigint",
        }
    ),
    "post_history": FeedLayout(
        {
            "post_history_id": "bigint",
            "post_history_type_id": "bigint",
            "post_id": "bigint",
            "creation_date": "timestamp_ntz",
            "user_id": "bigint",
            "text": "string",
            "comment": "string",
        }
    ),
    "post_links": FeedLayout(
        {
            "post_link_id": "bigint",
            "creation_date": "timestamp_ntz",
            "post_id": "bigint",
            "related_post_id": "bigint",
            "link_type_id": "bigint",
        }
    ),
    "posts": FeedLayout(
        {
            "post_id": "bigint",
            "post_type_id": "bigint",
            "creation_date": "timestamp_ntz",
            "score": "bigint",
            "view_count": "bigint",
            "title": "string",
            "body": "string",
            "owner_user_id": "bigint",
            "last_editor_user_id": "bigint",
            "last_edit_date": "timestamp_ntz",
            "last_activity_date": "timestamp_ntz",
            "tags": "string",
            "answer_count": "bigint",
            "comment_count": "bigint",
            "accepted_answer_id": "bigint",
            "parent_id": "bigint",
            "closed_date": "timestamp_ntz",
        }
    ),
    "tags": FeedLayout(
        {
            "tag_id": "bigint",
            "tag_name": "string",
            "count": "bigint",
            "excerpt_post_id": "bigint",
            "wiki_post_id": "bigint",
        },
        separator="\t",
    ),
    "users": FeedLayout(
        {
            "user_id": "bigint",
            "display_name": "string",
            "about_me": "string",
            "reputation": "bigint",
            "creation_date": "timestamp_ntz",
            "last_access_date": "timestamp_ntz",
            "views": "bigint",
            "up_votes": "bigint",
            "down_votes": "bigint",
            "account_id": "bigint",
        }
    ),
    "votes": FeedLayout(
        {
            "vote_id": "bigint",
            "post_id": "bigint",
            "vote_type_id": "bigint",
            "creation_date": "date",
        },
        separator="|",
    ),
}

# The JSON feed and the schema of its typed view.
COMMENTS_FEED = "comments"
COMMENT_COLUMNS = {
    "comment_id": "bigint",
    "creation_date": "timestamp_ntz",
    "post_id": "bigint",
    "score": "bigint",
    "text": "string",
    "user_id": "bigint",
}

FEEDS = (*LAYOUTS, COMMENTS_FEED)

# Default path prefix for each feed's files; a load can override these.
FEED_FOLDERS = {feed: f"{feed}/" for feed in FEEDS}

# Maps each table in a data directory, except ``stage_files``, to the feed that defines its schema.
LOADED_TABLES = {
    "forum_users": "users",
    "posts": "posts",
    "post_history": "post_history",
    "post_links": "post_links",
    "votes": "votes",
    "badges": "badges",
}
