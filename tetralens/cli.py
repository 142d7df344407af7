"""Command-line interface with one subcommand per job, plus ``report`` to run a single report."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tetralens.classify.models import MAX_TREE_DEPTH, standard_learners
from tetralens.forum.schema import FEEDS, LAYOUTS
from tetralens.plans.classifier_study import run_classifier_study
from tetralens.plans.daily_activity import (
    ACTIVITIES,
    build_daily_activity,
    refresh_daily_activity,
)
from tetralens.plans.hotel_study import run_hotel_study, run_synthetic_control
from tetralens.plans.incremental import load_new_files
from tetralens.plans.input_profile import profile_inputs
from tetralens.plans.review_mining import run_review_mining
from tetralens.plans.tip_study import run_tip_study
from tetralens.plans.users import migrate_tenure, upsert_users
from tetralens.plans.warehouse import (
    load_by_prefix,
    load_line_files,
    run_warehouse,
    validate_stage,
)
from tetralens.reports import get_all_reports
from tetralens.reviews import word_list
from tetralens.session import build_session
from tetralens.streaming.arrivals import read_stage_stream
from tetralens.streaming.forum import ingest_comments
from tetralens.streaming.job import StreamJob


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print a preview of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tetralens").setLevel(logging.INFO)
    handler = options.pop("run")
    try:
        result = handler(build_session(), **options)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"tetralens: {error}") from error
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Arguments map to handler parameters by name and use their defaults."""
    parser = argparse.ArgumentParser(prog="tetralens")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional: str, **optional: type
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional:
            subparser.add_argument(arg_name)
        for arg_name, arg_type in optional.items():
            subparser.add_argument(f"--{arg_name.replace('_', '-')}", type=arg_type)
        return subparser

    add_command("warehouse", run_warehouse, "stage", "database")
    add_command("validate-stage", validate_stage, "stage", "database")
    add_command("load-new", load_new_files, "stage", "table").add_argument(
        "feed", choices=LAYOUTS
    )
    for feed_parser in (
        add_command("load-prefix", load_by_prefix, "stage", "prefix", "database"),
        add_command("load-lines", load_line_files, "path", "database"),
    ):
        feed_parser.add_argument("feed", choices=FEEDS)
    add_command("migrate-users", migrate_tenure, "table")
    add_command("upsert-users", upsert_users, "stage", "table")
    add_command("build-activity", _build_activity, "database", "table")
    add_command("refresh-activity", refresh_daily_activity, "stage", "table")
    add_command("follow-comments", _stream_comments, "stage", "folder", interval=str)
    add_command("profile", _profile_csv).add_argument("paths", nargs="+")
    add_command(
        "word-list",
        _build_word_list,
        "lexicon",
        "stopwords",
        "nouns",
        "irregular_plurals",
        "output",
    )
    add_command(
        "reviews", _mine_reviews, "reviews_csv", "words", "output", restaurant=str
    )
    add_command(
        "hotel-study", run_hotel_study, "spend_csv", "output", treated=int, control=int
    )
    add_command(
        "synthetic-control", _run_synthetic_control, "panel", "output", treated=int
    )
    add_command("tip-study", run_tip_study, "rides_csv", "output", cutoff=float)
    study_options = {"key": str, "label": str, "forest_depth": int}
    add_command(
        "classifier-study",
        _run_classifier_study,
        "samples_csv",
        "output",
        **study_options,
    )
    report_parser = add_command("report", _run_report, "data_dir", output=str)
    report_parser.add_argument(
        "name", choices=get_all_reports(), metavar="name", help="%(choices)s"
    )
    return parser


def _run_report(
    spark: SparkSession, data_dir: str, name: str, output: str | None = None
) -> DataFrame:
    """Run one report on a directory of Parquet tables, and optionally save its result."""
    result_df = get_all_reports()[name](spark, data_dir)
    return result_df if output is None else _stored(result_df, output)


def _profile_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Show the first rows, inferred types and missing values of CSV inputs."""
    return profile_inputs(spark, {path: path for path in paths})


def _build_word_list(
    spark: SparkSession,
    lexicon: str,
    stopwords: str,
    nouns: str,
    irregular_plurals: str,
    output: str,
) -> DataFrame:
    """Build the word table for review mining from four text files."""
    lemmas_df = word_list.derive_noun_lemmas(
        word_list.read_words(spark, nouns),
        word_list.read_irregular_plurals(spark, irregular_plurals),
    )
    words_df = word_list.build_word_list(
        word_list.read_lexicon(spark, lexicon),
        word_list.read_words(spark, stopwords),
        lemmas_df,
    )
    return _stored(words_df, output)


def _mine_reviews(spark: SparkSession, words: str, **options: str) -> DataFrame:
    """Mine a review file for sentiment, complaints, topics and aspects; ``words`` is Parquet."""
    return run_review_mining(spark, word_list=spark.read.parquet(words), **options)


def _build_activity(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Build the initial daily activity table from the warehouse tables."""
    tables = {feed: spark.table(f"{database}.{feed}") for feed in ACTIVITIES}
    return build_daily_activity(tables, table)


def _run_synthetic_control(
    spark: SparkSession, panel: str, output: str, **options: int
) -> DataFrame:
    """Compare a market with a synthetic control of non-concert markets; ``panel`` is Parquet."""
    return run_synthetic_control(spark.read.parquet(panel), output, **options)


def _run_classifier_study(
    spark: SparkSession, forest_depth: int = MAX_TREE_DEPTH, **options: str
) -> DataFrame:
    """Train a random forest and boosted trees on 75% of the samples, and test them on the rest."""
    return run_classifier_study(
        spark, learners=standard_learners(forest_depth), **options
    )


def _stream_comments(
    spark: SparkSession, stage: str, folder: str, interval: str | None = None
) -> None:
    """Ingest the available comment files once, or continuously if a trigger interval is given."""
    job = StreamJob(spark, folder, interval)
    ingest_comments(job, read_stage_stream(spark, stage))
    job.wait()


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
