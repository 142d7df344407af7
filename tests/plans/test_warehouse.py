"""All staged files in this module, including the malformed ones, are synthetic test data."""

import gzip
import json
import os
from datetime import date, datetime
from itertools import count

import pytest

from tests.support import assert_rows, make_forum_table, staged, write_files
from tetralens.forum.feeds import ParsedFeed
from tetralens.forum.schema import FEEDS
from tetralens.plans import incremental, users, warehouse
from tetralens.plans.daily_activity import (
    ACTIVITIES,
    build_daily_activity,
    refresh_daily_activity,
)
from tetralens.session import settings
from tetralens.sources import catalog
from tetralens.sources.stage import READ_BYTES, read_stage

STAGE_FILES = {
    "badges/1.csv": "h\n1,7,Helper,2020-01-01 00:00:00,1\n2,7,Helper,,gold\n",
    "comments/1.json": '[{"comment_id": 1, "text": "hi"}, {"comment_id": "1"}]',
    "comments/2.json": '[{"comment_id": 2',
    "logs/1.txt": "not a feed",
    "post_history/1.csv": "h\n1,1,5,,7,Title,typo\n",
    "posts/1.csv": 'h\n5,1,2020-01-02T03:04:05,,,Title,"two\nlines",,,,,,0,,,,\n',
    "users/1.csv": "h\n7,Ann,,10,2015-12-31 00:00:00,2023-01-01 00:00:00,,,,\n",
    "votes/1.psv": "h\n1|5|12|2020-01-03\n",
    "votes/again.psv": "h\n1|5|12|2020-01-03\n",
    "votes/empty.psv": "",
}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def fail_after_calls(monkeypatch, target, name, allowed_calls):
    """Patch a function to raise ``SimulatedCrash`` on every call after ``allowed_calls`` calls."""
    original = getattr(target, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= allowed_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def table_names(spark, database):
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()}


def test_rerun_after_crash_builds_complete_warehouse(
    spark, database, tmp_path, monkeypatch
):
    stage = write_files(tmp_path, STAGE_FILES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after_calls(patch, catalog, "rename_table", 3)
        warehouse.run_warehouse(spark, stage, database)

    posted_at = datetime(2020, 1, 2, 3, 4, 5)
    totals = warehouse.run_warehouse(spark, stage, database)
    assert_rows(totals, [(posted_at, posted_at, 1, 100.0, 0.0, 100.0, 1, 1, 1)])
    assert_rows(spark.table(f"{database}.top_commenters"), [("Ann", 1)])
    assert_rows(spark.table(f"{database}.most_edited_posts"), [(5, "Title", 1)])
    n_feeds = 8
    n_view_and_quarantine = 2
    n_metrics = 13
    assert (
        len(table_names(spark, database)) == n_feeds + n_view_and_quarantine + n_metrics
    )
    report = {
        row[0]: row[1:]
        for row in warehouse.load_report(spark, stage, database).collect()
    }
    assert report["badges"] == (1, 0, 0, 1, 1, 1, 0)
    assert report["comments_json"] == (2, 0, 0, 2, 1, 1, 9)
    assert report["tags"] == (0, 0, 0, 0, 0, 0, 0)
    assert report["votes"] == (3, 0, 0, 2, 0, 1, 0)


def test_folder_stage_load_matches_parquet_stage_load(spark, data_root, tmp_path):
    parquet_path = str(data_root / "sf0.001" / "stage_files.parquet")
    edge_cases = {
        "votes/_late.psv": "h\n1|||\n",
        "votes/.x/y": "h\nbad",
        "comments/empty.json": "",
    }
    files = (
        dict(spark.read.parquet(parquet_path).select("path", "content").collect())
        | edge_cases
    )
    staged(spark, files).write.parquet(str(tmp_path / "packed.parquet"))
    results = []
    for stage in (
        str(tmp_path / "packed.parquet"),
        write_files(tmp_path / "folder", files),
    ):
        database = catalog.scratch_database(spark)
        warehouse.load_feeds(spark, stage, database)
        names = [
            *map(warehouse.table_name, FEEDS),
            "structured_comments",
            "stage_rejects",
        ]
        tables = [spark.table(f"{database}.{name}").drop("v") for name in names]
        results.append([read_stage(spark, stage).select("path", "size_bytes"), *tables])
    for parquet_df, folder_df in zip(*results, strict=True):
        assert_rows(folder_df, parquet_df.collect())


def test_load_by_prefix_preserves_rejects_of_other_feeds(spark, database, tmp_path):
    files = {
        "badges.csv": STAGE_FILES["badges/1.csv"],
        "badges.csv_empty": "",
        "badgesXcsv": STAGE_FILES["badges/1.csv"],
        "comments.json": STAGE_FILES["comments/1.json"],
        "comments.json_2": STAGE_FILES["comments/2.json"],
    }
    stage = write_files(tmp_path, files)
    warehouse.load_by_prefix(spark, stage, database, "comments", "comments.json")
    for _ in range(2):
        report = warehouse.load_by_prefix(
            spark, stage, database, "badges", "badges.csv"
        )
    assert_rows(
        report, [("badges.csv", "badges", 1, 1), ("badges.csv_empty", "badges", 0, 0)]
    )
    assert_rows(
        spark.table(f"{database}.badges").select("badge_id", "class"), [(1, "Gold")]
    )
    assert spark.table(f"{database}.structured_comments").count() == 2
    expected = [("badges.csv", "badges"), ("comments.json_2", "comments")]
    assert_rows(
        spark.table(f"{database}.stage_rejects").select("path", "feed"), expected
    )
    warehouse.load_by_prefix(spark, stage, database, "badges", "badges.csv_")
    assert_rows(
        spark.table(f"{database}.stage_rejects").select("path", "feed"), expected[1:]
    )


def test_large_and_compressed_files_load_atomically(spark, database, tmp_path):
    text = "word\n" * 2_000
    n_records = 2 * READ_BYTES // 10_000
    tags = "h\n" + f'1\t"{text}"\t\t\t\n' * n_records + "bad\n"
    comments = json.dumps([{"text": text}] * n_records)
    files = {
        "tags/plain": tags,
        "tags/without_suffix": gzip.compress(tags.encode()),
        "tags/cut.gz": gzip.compress(tags.encode())[:-8],
        "comments/whole.gz": gzip.compress(comments.encode()),
        "comments/cut.gz": gzip.compress(b"[1]")[:-8],
        "comments/unclosed": comments[:-1],
    }
    warehouse.load_feeds(
        spark, write_files(tmp_path, files), database, ["tags", "comments"]
    )
    assert_rows(
        spark.table(f"{database}.tags").groupBy("tag_name").count(),
        [(text, 2 * n_records)],
    )
    comments_df = spark.table(f"{database}.structured_comments")
    assert_rows(comments_df.groupBy("text").count(), [(text, n_records)])
    expected = [
        ("tags/plain", n_records + 1, "bad_shape"),
        ("tags/without_suffix", n_records + 1, "bad_shape"),
        ("tags/cut.gz", 0, "bad_archive"),
        ("comments/cut.gz", 0, "bad_archive"),
        ("comments/unclosed", 0, "bad_json"),
    ]
    rejects = spark.table(f"{database}.stage_rejects")
    assert_rows(rejects.select("path", "record_no", "reason"), expected)


def test_rows_and_rejects_share_a_single_file_scan(spark, tmp_path):
    files = read_stage(spark, write_files(tmp_path, STAGE_FILES))
    with ParsedFeed.of_files(files, "badges") as parsed:
        assert parsed.rows().count() == 1
        write_files(tmp_path, {"badges/1.csv": ""})
        assert parsed.rejects().count() == 1


@pytest.mark.parametrize("step", ["append_missing", "rename_table"])
def test_late_arriving_records_backdate_events_after_crash(
    spark, database, tmp_path, monkeypatch, step
):
    day1, day2, day3 = (date(2020, 1, day) for day in (1, 2, 3))
    tables = {feed: make_forum_table(spark, feed, "", []) for feed in ACTIVITIES}
    tables["votes"] = make_forum_table(
        spark, "votes", "vote_id creation_date", [(1, day3), (2, day1)]
    )
    table = f"{database}.daily"
    build_daily_activity(tables, table)
    records = f"h\n1|||{day2}\n2|||{day3}\n3|||{day1}\n3|||{day1}\n|||{day1}\nbad\n"
    stage = write_files(tmp_path, {"votes/1": records})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after_calls(patch, catalog, step, int(step == "rename_table"))
        refresh_daily_activity(spark, stage, table)
    expected = [
        ("vote", day1, 1, 2, 2),
        ("vote", day2, 0, 1, 3),
        ("vote", day3, 1, 0, 3),
    ]
    assert_rows(refresh_daily_activity(spark, stage, table), expected)
    assert spark.table(f"{table}_rejects").count() == 1


def test_comments_view_includes_rows_inserted_later(spark, database, tmp_path):
    warehouse.load_feeds(
        spark, write_files(tmp_path, STAGE_FILES), database, ["comments"]
    )
    late_df = spark.sql("""SELECT 'late', 1, parse_json('{"comment_id": 3}'), 'raw'""")
    late_df.write.insertInto(f"{database}.comments_json")
    assert_rows(
        spark.table(f"{database}.structured_comments").select("comment_id"),
        [(1,), (1,), (3,)],
    )


def test_create_database_rejects_location_with_orphaned_files(spark, tmp_path):
    with pytest.raises(FileExistsError, match="lasting catalog"):
        catalog.create_database(
            spark, "forgotten", write_files(tmp_path, {"users/part": "rows"})
        )


def test_large_line_delimited_files_are_split_across_tasks(spark, database, tmp_path):
    files = {
        "tags.tsv": "header\r\n"
        + '1\t"a\t""b"\t\t\t\r\n\r\n\t\\ \t\t\t\n' * 500
        + '2\t"open\n',
        "comments.jsonl": '{"comment_id": 1}\n\n' * 500 + '{"comment_id": 2} junk',
    }
    folder = write_files(tmp_path, files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for _ in range(2):
            warehouse.load_line_files(spark, f"{folder}/tags.tsv", database, "tags")
        warehouse.load_line_files(
            spark, f"{folder}/comments.jsonl", database, "comments"
        )
    tags = spark.table(f"{database}.tags")
    assert len(tags.inputFiles()) > 5
    assert_rows(
        tags.groupBy("tag_id", "tag_name").count(),
        [(1, 'a\t"b', 500), (None, "\\ ", 500)],
    )
    assert spark.table(f"{database}.comments_json").count() == 500
    rejects = spark.table(f"{database}.stage_rejects").select("reason", "raw")
    assert_rows(
        rejects, [("bad_shape", '2\t"open'), ("bad_json", '{"comment_id": 2} junk')]
    )


@pytest.fixture
def user_table(spark, database):
    rows = [(1, datetime(2020, 12, 31), datetime(2021, 1, 1))] * 2 + [
        (None, None, None)
    ]
    users_df = make_forum_table(
        spark, "users", "user_id creation_date last_access_date", rows
    )
    catalog.replace_table(users_df, f"{database}.users")
    return f"{database}.users"


@pytest.mark.parametrize("statements", range(11))
def test_migration_recovers_from_crash_at_any_statement(
    spark, database, user_table, monkeypatch, statements
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after_calls(patch, spark, "sql", statements)
        users.migrate_tenure(spark, user_table)
    migrated = users.migrate_tenure(spark, user_table)
    assert_rows(
        migrated.select("user_id", "years_of_activity"), [(1, 1), (1, 1), (None, None)]
    )
    assert table_names(spark, database) == {"users"}


def test_failed_promotion_restores_production_table(spark, database, user_table):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        catalog.promote_table(spark, f"{database}.missing", user_table)
    assert spark.table(user_table).count() == 3
    assert table_names(spark, database) == {"users"}


def test_clone_is_independent_and_added_column_defaults_to_null(
    spark, database, user_table
):
    catalog.clone_table(spark, user_table, f"{database}.copy")
    catalog.add_column(spark, f"{database}.copy", "extra", "int")
    assert "extra" not in spark.table(user_table).columns
    catalog.drop_table(spark, user_table)
    assert_rows(spark.table(f"{database}.copy").select("extra"), [(None,)] * 3)


def test_upsert_keeps_latest_row_and_is_idempotent(spark, database, tmp_path):
    table = f"{database}.users"
    last_access = datetime(2022, 1, 1)
    existing_rows = [
        (1, "newer", last_access),
        (2, "tied", last_access),
        (None, "no id", last_access),
    ]
    catalog.replace_table(
        make_forum_table(
            spark, "users", "user_id display_name last_access_date", existing_rows
        ),
        table,
    )
    records = [
        "1,never seen,,,,",
        f"2,staged,,,,{last_access}",
        "3,a,,,,",
        "3,b,,,,",
        ",no id,,,,",
        "x,,,,,",
    ]
    stage = write_files(
        tmp_path, {"users/1.csv": "h\n" + "".join(f"{r},,,,\n" for r in records)}
    )

    merged = users.upsert_users(spark, stage, table)
    expected = [(1, "newer", "kept"), (2, "staged", "updated"), (3, "b", "inserted")]
    assert_rows(merged.select("user_id", "display_name", "outcome"), expected)
    first_run_rows = merged.drop("outcome").collect()
    assert_rows(users.upsert_users(spark, stage, table).drop("outcome"), first_run_rows)
    assert spark.table(f"{table}_without_id").count() == 2
    assert_rows(
        spark.table(f"{table}_rejects").select("record_no", "field_no"), [(6, 1)]
    )


@pytest.mark.parametrize("writes", [1, 3])
def test_new_files_load_exactly_once_after_crash(
    spark, database, tmp_path, monkeypatch, writes
):
    def load():
        return incremental.load_new_files(
            spark, str(tmp_path), "votes", f"{database}.votes"
        )

    write_files(tmp_path, {"votes/1": "h\n1|||\nbad\n"})
    assert load() == 1
    write_files(tmp_path, {"votes/1": "h\n9|||\n", "votes/2": "h\n1|||\nbad\n"})
    os.utime(tmp_path / "votes/2", (0, 0))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after_calls(patch, incremental, "replace_partition", writes)
        load()
    assert (load(), load()) == (1, 0)
    votes_df = spark.table(f"{database}.votes").select(
        "vote_id", "source_path", "load_run"
    )
    assert_rows(votes_df, [(1, "votes/1", 1), (1, "votes/2", 2)])
    assert spark.table(f"{database}.votes_rejects").count() == 2
