"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns, including any extra ones. The first stage drops null
and empty texts; for how later stages handle those, and null or duplicate ids, see the operator each
stage calls. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.llm.decontamination import drop_contaminated
from tetralens.llm.language import drop_unidentified
from tetralens.llm.language_text import fit_text_model
from tetralens.llm.packing import pack_documents
from tetralens.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from tetralens.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from tetralens.llm.schema import read_corpus_table
from tetralens.llm.simhash import drop_near_duplicates
from tetralens.llm.tokenizing import tokenizer_path
from tetralens.session import build_session
from tetralens.sources.scratch import create_scratch_folder, scratch_scope
from tetralens.sources.tables import ResultFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus's labelled languages."""
    model = fit_text_model(read_corpus_table(spark, sf_dir, "documents"))
    return drop_unidentified(docs, model, F.col("source"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text spans that already occur in earlier documents and recompute ``n_chars``."""
    deduplicated_df = remove_duplicate_spans(docs, find_duplicate_spans(docs))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a training sequence."""
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    ).pieces_with_ids()


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each result is written as ``<stage>.parquet`` to the new directory ``output`` (a scratch
    directory by default) and read back. A stage's other intermediate data is released when it ends.
    """
    results = ResultFolder(spark, output or create_scratch_folder(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = results.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
