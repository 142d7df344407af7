"""The reviews in this module are synthetic test data."""

import inspect

import pytest

from tests.support import assert_rows, write_files
from tetralens.cli import build_parser, main
from tetralens.sources.tables import read_table

COMMAND_LINES = [
    "warehouse stage forum",
    "validate-stage stage forum",
    "load-new stage forum.votes votes",
    "load-prefix stage badges.csv forum badges",
    "load-lines votes.psv forum votes",
    "build-activity forum forum.daily",
    "refresh-activity stage forum.daily",
    "synthetic-control spend.parquet out --treated 1",
    "migrate-users forum.users",
    "upsert-users stage forum.users",
    "follow-comments stage job --interval 1minute",
    "profile a.csv b.csv",
    "word-list lexicon stopwords nouns plurals out",
    "reviews reviews.csv words out --restaurant Deli",
    "hotel-study spend.csv out --treated 1 --control 2",
    "tip-study tips.csv out --cutoff 12.5",
    "classifier-study wine.csv out --key id --label good --forest-depth 12",
    "report tables user_count --output out",
]


@pytest.mark.parametrize("line", COMMAND_LINES)
def test_parsed_arguments_match_job_signature(line):
    options = vars(build_parser().parse_args(line.split()))
    inspect.signature(options.pop("run")).bind("spark", **options)


def test_help_lists_every_command():
    assert all(
        line.split()[0] in build_parser().format_help() for line in COMMAND_LINES
    )


def test_report_command_prints_and_writes_result(spark, data_dir, tmp_path, capsys):
    main(
        [
            "report",
            data_dir,
            "top_reputation",
            "--output",
            str(tmp_path / "top.parquet"),
        ]
    )
    assert "display_name" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path), "top").count() == 5


def test_reviews_command_processes_csv_input(spark, data_dir, tmp_path):
    content = 'restaurant,review\nDeli,We ate.\nDeli,"Awful,\njust awful"\n,bad\nDeli,good, bad\n'
    input_dir = write_files(tmp_path / "in", {"1.csv": content})
    output_dir = str(tmp_path / "out")
    main(
        [
            "reviews",
            input_dir,
            f"{data_dir}/word_list.parquet",
            output_dir,
            "--restaurant",
            "Deli",
        ]
    )
    assert_rows(
        read_table(spark, output_dir, "complaints"), [(1, 2, "Awful,\njust awful")]
    )
    assert read_table(spark, output_dir, "topic_words").isEmpty()
    assert_rows(
        read_table(spark, output_dir, "rejected_rows").select("reason"),
        [("bad_shape",)],
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="No input found"):
        main(["tip-study", str(tmp_path / "nowhere"), str(tmp_path / "out")])
