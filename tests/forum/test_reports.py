from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows, make_forum_table, open_duckdb, physical_plan
from tetralens.forum import activity, audits, links, metrics, queries, threads
from tetralens.forum.feeds import decode_badge_class

NOON = datetime(2020, 6, 1, 12)


def minutes(offset):
    return NOON + timedelta(minutes=offset)


def test_metrics_on_empty_tables(spark):
    users, posts, votes = (
        make_forum_table(spark, feed, "", []) for feed in ("users", "posts", "votes")
    )
    assert_rows(metrics.user_count(users), [(0,)])
    assert_rows(metrics.flagged_posts(votes), [(0,)])
    assert_rows(metrics.recent_access_pct(users), [(None,)])
    assert_rows(metrics.accepted_answer_pct(posts), [(None,)])
    assert_rows(metrics.post_date_range(posts), [(None, None)])


def test_nulls_count_only_in_denominator(spark):
    rows = [(1, datetime(2023, 1, 1)), (2, None), (None, datetime(2024, 1, 1))]
    users = make_forum_table(spark, "users", "user_id last_access_date", rows)
    posts = make_forum_table(
        spark, "posts", "post_type_id answer_count", [(1, 0), (1, None), (2, 0)]
    )
    assert_rows(metrics.recent_access_pct(users), [(50.0,)])
    assert_rows(metrics.no_answer_pct(posts), [(50.0,)])


def test_top_reputation_deduplicates_and_orders_by_code_point(spark):
    rows = [("ann", 9), ("ann", 9), ("Zed", 9), (None, 9), ("bob", None), ("ann", 1)]
    users = make_forum_table(spark, "users", "display_name reputation", rows)
    assert metrics.top_reputation(users, 4).collect() == [
        ("Zed", 9),
        ("ann", 9),
        (None, 9),
        ("ann", 1),
    ]


def test_decode_badge_class_defaults_to_unknown(spark):
    badges = make_forum_table(
        spark, "badges", "class_code", [(1,), (2,), (3,), (9,), (None,)]
    )
    classes = [row["class"] for row in decode_badge_class(badges).collect()]
    assert classes == ["Gold", "Silver", "Bronze", "Unknown", "Unknown"]


def test_duplicates_on_either_join_side_multiply_edit_count(spark):
    post_rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "no ids"),
        (3, "no history"),
        (4, None),
        (None, "x"),
    ]
    history_rows = [(1, 10), (1, 10), (1, 11), (2, None), (4, 12), (None, 13)]
    actual = metrics.most_edited_posts(
        make_forum_table(spark, "posts", "post_id title", post_rows),
        make_forum_table(
            spark, "post_history", "post_id post_history_id", history_rows
        ),
    )
    assert actual.collect() == [(1, "a", 6), (1, "b", 3), (2, "no ids", 0)]


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        (1, 5, None),
        (1, 5, None),
        (2, 5, None),
        (2, None, 5),
        (None, 1, 1),
        (None, 2, 2),
    ]
    votes = make_forum_table(spark, "votes", "vote_id post_id vote_type_id", rows)
    actual = audits.key_audit({"votes": votes, "empty": votes.limit(0)})
    assert_rows(actual, [("votes", 6, 2, 2, 1, 1), ("empty", 0, 0, 0, 0, 0)])


def test_foreign_key_audit_ignores_duplicate_and_null_parent_keys(spark):
    tables = {
        "posts": make_forum_table(spark, "posts", "post_id", [(1,), (1,), (None,)]),
        "votes": make_forum_table(
            spark, "votes", "post_id", [(1,), (1,), (2,), (2,), (None,)]
        ),
        "links": make_forum_table(spark, "post_links", "", []),
    }
    actual = audits.foreign_key_audit(
        tables, {"posts.post_id": ["votes.post_id", "links.post_id"]}
    )
    assert_rows(actual, [("votes.post_id", 1, 2, 2, 1), ("links.post_id", 0, 0, 0, 0)])


def test_retention_has_no_gaps_and_no_negative_tenure(spark):
    rows = [
        (1, NOON, datetime(2019, 1, 1)),
        (2, NOON, None),
        (2, None, datetime(2022, 1, 1)),
    ]
    users = make_forum_table(
        spark, "users", "user_id creation_date last_access_date", rows
    )
    expected = [(2020, 0, 2, 2, 100.0), (2020, 1, 2, 1, 50.0), (2020, 2, 2, 1, 50.0)]
    assert_rows(activity.cohort_retention(users), expected)


def test_answer_delay_ignores_answers_created_before_question(spark):
    rows = [
        *[
            (1, 1, None, NOON),
            (1, 1, None, minutes(5)),
            (2, 1, None, datetime(2021, 1, 1)),
        ],
        *[
            (3, 2, 1, minutes(-1)),
            (4, 2, 1, minutes(2.5)),
            (5, 2, 1, minutes(9)),
            (6, 2, 2, NOON),
        ],
    ]
    posts = make_forum_table(
        spark, "posts", "post_id post_type_id parent_id creation_date", rows
    )
    assert_rows(
        threads.answer_delay_by_year(posts),
        [(2020, 1, 1, 2.5, 2.5), (2021, 1, 0, None, None)],
    )


def test_latest_revision_is_selected_even_if_text_is_null(spark):
    rows = [
        *[(1, 1, 1, NOON, "old title"), (1, 4, 2, minutes(1), None)],
        *[
            (1, 2, 4, NOON, "later id"),
            (1, 5, 3, NOON, "smaller id"),
            (1, 5, None, NOON, "no id"),
        ],
        (1, 10, 9, minutes(9), "closed"),
    ]
    columns = "post_id post_history_type_id post_history_id creation_date text"
    actual = threads.post_latest_revision(
        make_forum_table(spark, "post_history", columns, rows)
    )
    assert_rows(actual, [(1, None, "later id", None, 4, minutes(1))])


def test_question_features_returns_one_row_per_question(spark):
    rows = [
        (1, 1, -2, "é😀", None),
        (1, 1, -3, None, 7),
        (2, 2, 1, None, None),
        (None, 1, 1, "", 1),
    ]
    posts = make_forum_table(
        spark, "posts", "post_id post_type_id score title accepted_answer_id", rows
    )
    assert_rows(threads.question_features(posts), [(1, -2.0, 0.0, 0.0, 2.0, 0.0, 1)])


def test_duplicate_chain_roots_uses_latest_duplicate_link(spark):
    rows = [
        (1, 2, 3, None),
        (1, 9, 3, NOON),
        (1, 8, 3, NOON),
        (1, 1, 3, minutes(1)),
        (8, 5, 1, NOON),
    ]
    post_links = make_forum_table(
        spark, "post_links", "post_id related_post_id link_type_id creation_date", rows
    )
    assert_rows(links.duplicate_chain_roots(post_links), [(1, 8, 8, 1)])


@pytest.mark.parametrize(
    ("report", "pushed", "unread"),
    [
        (queries.gold_badge_counts, "EqualNullSafe(class_code,1)", "badge_id"),
        (queries.no_answer_pct, "EqualTo(post_type_id,1)", "body"),
        (queries.top_commenters, "IsNotNull(comment)", "about_me"),
        (queries.tag_question_health, "StringStartsWith(path,tags/)", "body"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, data_dir, report, pushed, unread):
    plan = physical_plan(report(spark, data_dir))
    assert pushed in plan and unread not in plan


def test_approx_active_users_is_within_tolerance(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    exact = open_duckdb(sf_dir).sql("""
        SELECT period, count(*), count(DISTINCT user_id)
        FROM post_history,
        unnest([strftime(creation_date, '%Y-%m'), strftime(creation_date, '%Y'), 'all'])
            AS periods (period)
        WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
        GROUP BY period ORDER BY period""")
    expected = [
        (*row, pytest.approx(users, rel=0.03, abs=1))
        for *row, users in exact.fetchall()
    ]
    assert sorted(queries.approx_active_users(spark, sf_dir).collect()) == expected
