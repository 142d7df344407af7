import tracemalloc
from pathlib import Path

import pytest

from tests.support import assert_rows, list_scratch_tables, write_files
from tetralens.operators.frames import create_literal_df
from tetralens.session import run_concurrently, settings
from tetralens.sources import csv_files
from tetralens.sources.delimited import FeedLayout, read_records
from tetralens.sources.filesystem import create_owned_folder, remove_owned_folder
from tetralens.sources.scratch import (
    materialize,
    materialize_result,
    release,
    scratch_scope,
)
from tetralens.sources.stage import feed_from_path, is_in_feed, read_stage
from tetralens.sources.tables import ResultFolder
from tetralens.sources.task_files import iter_folder_entries

FILES = {
    "posts/a b+%é.csv": "é\r\n",
    "posts/2025/empty.csv": "",
    "Posts/c": "x",
    "votes": "xy",
}
PREFIXES = {"posts": "posts/", "votes": "votes/"}


def test_stage_listing_includes_empty_and_hidden_files(spark, tmp_path):
    hidden_files = {
        "posts/_late": "x",
        "posts/._late.crc": "checksum",
        ".hidden/.crc": "",
    }
    files = read_stage(spark, write_files(tmp_path / "my stage", FILES | hidden_files))
    listing = files.select("path", feed_from_path(PREFIXES), "size_bytes")
    expected = [
        ("posts/a b+%é.csv", "posts", 4),
        ("posts/2025/empty.csv", "posts", 0),
        ("Posts/c", None, 1),
        ("votes", None, 2),
        ("posts/_late", "posts", 1),
        (".hidden/.crc", None, 0),
    ]
    assert_rows(listing, expected)


def test_large_folder_listing_uses_bounded_memory(tmp_path):
    for i in range(5_000):
        (tmp_path / f"posts_{i}.csv").touch()
    tracemalloc.start()
    try:
        file_count = sum(
            entry.is_file for entry in iter_folder_entries(f"file:{tmp_path}")
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert file_count == 5_000
    assert peak_bytes < 200_000


def test_reading_one_feed_does_not_open_other_files(spark, tmp_path):
    files = read_stage(
        spark, write_files(tmp_path, FILES | {"posts/a b+%é.csv": "h\né\r\n"})
    )
    (tmp_path / "votes").unlink()
    records = read_records(
        files.where(is_in_feed("posts", PREFIXES)), FeedLayout({"a": "string"})
    )
    assert_rows(records.select("path", "raw"), [("posts/a b+%é.csv", "é")])


def test_feed_is_resolved_by_longest_prefix_match(spark):
    files = create_literal_df(
        spark, [("post1",), ("post_links1",), ("Post",)], "path string"
    )
    prefixes = {"links": "post_links", "posts": "post"}
    assert [row[0] for row in files.select(feed_from_path(prefixes)).collect()] == [
        "posts",
        "links",
        None,
    ]
    assert_rows(files.where(is_in_feed("posts", prefixes)), [("post1",)])


@pytest.mark.parametrize("read", [read_stage, csv_files.read_inferred])
def test_missing_input_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        'a "b", c',
        "one\ntwo\r\nthree\rfour",
        " padded ",
        "back\\",
        '\\"',
        "#x",
        "NA",
        "😀",
        None,
    ]
    rows = [(str(i), text) for i, text in enumerate(texts)]
    csv_files.write_csv(
        create_literal_df(spark, rows, "n string, text string"), str(tmp_path / "out")
    )
    assert_rows(csv_files.read_text_columns(spark, str(tmp_path / "out")), rows)


def test_schema_inference_ignores_missing_values(spark, tmp_path):
    content = "n,fixed.acidity,free text,blank\r\n-1,2,1,\r\nNA,1.5E-3,x,N/A\r\n3,NaN,null,\r\n"
    path = write_files(tmp_path, {"input.csv": content})
    assert csv_files.profile_columns(csv_files.read_text_columns(spark, path)) == [
        ("n", 1, 3, 1, "integer", "bigint"),
        ("fixed.acidity", 2, 3, 1, "float", "double"),
        ("free text", 3, 3, 1, "text", "string"),
        ("blank", 4, 3, 3, None, "string"),
    ]
    inferred_df = csv_files.read_inferred(spark, path)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows(
        inferred_df,
        [(-1, 2.0, "1", None), (None, 0.0015, "x", None), (3, None, None, None)],
    )


def test_large_integers_keep_full_precision(spark, tmp_path):
    path = write_files(
        tmp_path, {"input.csv": f"a,b\n{10**19 + 1},{10**40 + 1}\n-1,2\n"}
    )
    profile = csv_files.profile_columns(csv_files.read_text_columns(spark, path))
    assert [column.inferred_kind for column in profile] == ["integer", "integer"]
    assert sorted(csv_files.read_inferred(spark, path).collect()) == [
        (-1, "2"),
        (10**19 + 1, str(10**40 + 1)),
    ]


def test_read_typed_selects_columns_by_name_and_rejects_invalid_rows(spark, tmp_path):
    content = (
        'x,extra,week\n1.5,a,23.0\nNA,"b,c",\n1,b,2.5\n2,good, but bad,3\n4,short\n'
    )
    path = write_files(tmp_path, {"input.csv": content})
    rows, rejects = csv_files.read_typed(spark, path, {"week": "bigint", "x": "double"})
    assert_rows(rows, [(23, 1.5), (None, None)])
    expected = [
        ("bad_value: week", '{"x":"1","extra":"b","week":"2.5"}'),
        ("bad_shape", "2,good, but bad,3"),
        ("bad_shape", "4,short"),
    ]
    assert_rows(rejects, expected)
    with pytest.raises(ValueError, match="fare"):
        csv_files.read_typed(spark, path, {"fare": "double"})


@pytest.mark.parametrize("row", ["A,good rice, but rude staff", "A"])
@pytest.mark.parametrize("multi_line", [False, True])
def test_read_text_columns_fails_on_wrong_field_count(spark, tmp_path, row, multi_line):
    path = write_files(tmp_path, {"input.csv": f"restaurant,review\nB,fine\n{row}\n"})
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        csv_files.read_text_columns(spark, path, multi_line).select(
            "restaurant"
        ).collect()


@pytest.mark.parametrize(
    ("last", "is_split"), [('"1,5",5" disk', True), ('5" x,"a\nb"', False)]
)
def test_files_are_split_unless_a_field_spans_lines(spark, tmp_path, last, is_split):
    path = write_files(tmp_path, {"input.csv": "a,b\n" + "1,2.5\n" * 1_000 + last})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = csv_files.read_text_columns(spark, path)
        assert (df.rdd.getNumPartitions() > 1, df.count()) == (is_split, 1_001)


def test_surrogate_keys_are_assigned_in_file_order(spark, tmp_path):
    path = write_files(tmp_path, {"1.csv": "x\nz\ny\n", "2.csv": "x\nb\nc\na\n"})
    keyed_df, _ = csv_files.read_typed(
        spark, path, {"x": "string", "id": "bigint"}, key="id"
    )
    assert_rows(keyed_df, zip("zybca", range(1, 6), strict=True))


def test_result_folder_does_not_overwrite_existing_output(spark, tmp_path):
    ResultFolder(spark, str(tmp_path)).write("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        ResultFolder(spark, str(tmp_path))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_tables_can_be_released(spark):
    tables_before = list_scratch_tables(spark)
    retained_df = materialize_result(spark, lambda: materialize(spark.range(3)))
    with scratch_scope():
        run_concurrently(
            spark, [lambda: materialize_result(spark, lambda: spark.range(3))]
        )
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1
        and retained_df.count() == 3
    )
    release(retained_df, spark.range(3))
    assert list_scratch_tables(spark) == tables_before


def test_preexisting_folder_is_not_removed(spark, tmp_path):
    create_owned_folder(spark, str(tmp_path))
    remove_owned_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_overlapping_config_overrides_restore_original_value(spark):
    conf_key = "spark.sql.shuffle.partitions"
    first = settings(spark, {conf_key: "3"})
    second = settings(spark, {conf_key: "5"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key) == "8"
