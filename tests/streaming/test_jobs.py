"""The comments and reviews in this module are synthetic test data."""

import os
import time
from datetime import date, datetime
from itertools import count

import pytest

from tests.support import (
    assert_rows,
    make_forum_table,
    list_scratch_tables,
    make_word_table,
    write_files,
)
from tetralens.causal.tips import bin_means
from tetralens.operators import dictionary
from tetralens.operators.frames import create_literal_df
from tetralens.sources.tables import read_table
from tetralens.streaming import forum, monitors
from tetralens.streaming.arrivals import read_parquet_stream, read_stage_stream
from tetralens.streaming.job import StreamJob
from tetralens.streaming.upsert_table import UpsertTable


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source directory, restart the job and process one file per micro-batch."""

    def run(start_queries, df, *static_inputs):
        df.coalesce(2).write.mode("append").parquet(str(tmp_path / "inbox"))
        job = StreamJob(spark, str(tmp_path / "job"))
        start_queries(
            job,
            read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema, 1),
            *static_inputs,
        )
        job.wait()
        return job

    return run


def test_comments_are_ingested_once_across_restarts(spark, tmp_path):
    file_batches = [
        {
            "comments/1": '[{"comment_id": 1, "text": "a"}, {"text": "no id"}]',
            "comments/2": "[{",
        },
        {
            "comments/3": '[{"text": "a", "comment_id": "1"}, {"comment_id": 1}]',
            "logs/1": "[{}]",
        },
    ]
    for files in file_batches:
        stage = write_files(tmp_path / "stage", files)
        if "comments/3" in files:
            os.utime(f"{stage}/comments/3", (1e9, 1e9))
        job = StreamJob(spark, str(tmp_path / "job"))
        forum.ingest_comments(job, read_stage_stream(spark, stage))
        job.wait()
    assert_rows(
        job.table("comments").select("comment_id", "text"), [(1, "a"), (1, None)]
    )
    rejects = job.table("comment_rejects").select("path", "record_no", "reason")
    assert_rows(rejects, [("comments/1", 2, "no_id"), ("comments/2", 0, "bad_json")])


def test_daily_flags_handle_late_and_duplicate_votes(spark, deliver):
    def make_votes(*rows):
        return make_forum_table(
            spark, "votes", "vote_id post_id vote_type_id creation_date", rows
        )

    recent, old = date(2024, 1, 1), date(2014, 1, 1)
    deliver(
        forum.track_daily_flags,
        make_votes((1, 5, 12, recent), (2, 5, 2, recent), (3, 5, 4, None)),
    )
    late_votes = make_votes((1, 6, 12, recent), (1, 5, 4, recent), (None, None, 4, old))
    job = deliver(forum.track_daily_flags, late_votes)
    assert_rows(job.table("daily_flags"), [(recent, 1, 1, 2), (old, 0, 0, 0)])


def test_duplicate_history_id_counts_once_but_advances_last_update(spark, deliver):
    def make_history(*rows):
        return make_forum_table(
            spark, "post_history", "post_id post_history_id creation_date", rows
        )

    posts = make_forum_table(
        spark, "posts", "post_id title", [(1, "a"), (1, "b"), (2, None), (3, "c")]
    )
    early = datetime(2020, 1, 1)
    late = datetime(2021, 1, 1)
    deliver(forum.track_post_updates, make_history((1, 7, early), (2, 8, early)), posts)
    job = deliver(
        forum.track_post_updates,
        make_history((1, 7, late), (1, 9, early), (3, None, None)),
        posts,
    )
    assert_rows(job.table("post_updates"), [(1, "b", 2, late), (3, "c", 0, None)])


@pytest.mark.parametrize("max_inline_words", [100, 0], ids=["inline", "joined"])
def test_complaints_are_emitted_exactly_once(
    spark, deliver, monkeypatch, max_inline_words
):
    def make_reviews(*rows):
        return create_literal_df(
            spark, rows, "review_id bigint, restaurant string, review string"
        )

    monkeypatch.setattr(dictionary, "MAX_INLINE_WORDS", max_inline_words)
    initial_scratch_tables = list_scratch_tables(spark)
    words = make_word_table(spark, [("bad", -1.0, None, False, False, None)])
    deliver(
        monitors.monitor_reviews, make_reviews((9, "A", "bad"), (2, None, "bad")), words
    )
    job = deliver(
        monitors.monitor_reviews, make_reviews((3, "A", "bad"), (4, "B", None)), words
    )
    assert_rows(
        job.table("restaurant_sentiment"),
        [("A", 2, -0.25, 2, 9), ("B", 1, 0.0, 0, None)],
    )
    assert_rows(job.table("complaints").select("review_id"), [(2,), (3,), (9,)])
    assert list_scratch_tables(spark) == initial_scratch_tables


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    stage = write_files(tmp_path / "stage", {"comments/1": '[{"comment_id": 1}]'})
    job = StreamJob(
        spark, str(tmp_path / "job"), "200 milliseconds", state_partitions=2
    )
    forum.ingest_comments(job, read_stage_stream(spark, stage))
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        write_files(tmp_path, {"complete": '[{"comment_id": 1}, {"comment_id": 2}]'})
        (tmp_path / "complete").rename(f"{stage}/comments/2")
        deadline = time.monotonic() + 120
        while job.table("comments").count() < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        job.stop()
    assert_rows(job.table("comments").select("comment_id"), [(1,), (2,)])


def test_replaying_uncommitted_batch_is_idempotent(
    spark, data_dir, deliver, monkeypatch
):
    rides = read_table(spark, data_dir, "tips")
    original_upsert = UpsertTable.upsert
    call_counter = count(1)

    def fail_after_second_write(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        if next(call_counter) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(UpsertTable, "upsert", fail_after_second_write)
    with pytest.raises(Exception, match="stopped"):
        deliver(monitors.monitor_tips, rides.where("ride_id > 100").repartition(2))
    job = deliver(monitors.monitor_tips, rides.where("ride_id <= 100"))
    assert_rows(job.table("tip_bins"), bin_means(rides).collect())


def test_reads_skip_batches_older_than_snapshot(spark, tmp_path):
    def make_changes(*rows):
        return create_literal_df(spark, rows, "key int, value int")

    table = UpsertTable(
        spark, str(tmp_path), make_changes().schema, ["key"], snapshot_every=2
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(make_changes((batch_id, 0), (9, -batch_id)), batch_id)
    assert_rows(table.read(), [(0, 0), (1, 0), (2, 0), (3, 0), (9, -3)])
    assert not any(
        "0-changes" in file or "1-changes" in file for file in table.read().inputFiles()
    )
    for batch_id in (4, 5, 6):
        table.upsert(make_changes((9, -batch_id)), batch_id)
    assert_rows(table.read(), [(0, 0), (1, 0), (2, 0), (3, 0), (9, -6)])
    assert sorted(int(batch_dir.name[:12]) for batch_dir in tmp_path.iterdir()) == [
        4,
        5,
        6,
    ]
