"""Queries that run each operator with production settings on the full tables of a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.llm.class_model import fit_class_model, score_texts
from tetralens.llm.decontamination import find_contamination
from tetralens.llm.language import identify_languages
from tetralens.llm.language_text import fit_text_model
from tetralens.llm.licenses import scan_licenses
from tetralens.llm.packing import pack_documents
from tetralens.llm.repeats import find_duplicate_spans, build_dedup_report
from tetralens.llm.schema import read_corpus_table
from tetralens.llm.simhash import find_near_duplicate_groups
from tetralens.llm.token_files import read_token_files, write_token_files
from tetralens.llm.tokenizing import tokenizer_path
from tetralens.llm.warc import read_warc, resolve_revisits, write_warc
from tetralens.sources.scratch import materialize, create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
EXPORT_TOKENIZER = "byte_bpe_50k.json"
EXPORT_END_ID = 2

# These phrases are always reported, even when a more specific rule overrides them.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a class model trained with a 1/7 holdout."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = fit_class_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.class_tokens.sum())).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def language_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every document (by ``doc_id``) and page (by ``page_id``).

    Additional signals are the markup and URL for pages, and the source for documents.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    pages = read_corpus_table(spark, sf_dir, "pages").toDF("doc_id", "url", "text")
    model = fit_text_model(docs)
    doc_languages = identify_languages(docs, model, F.col("source"))
    page_languages = identify_languages(pages, model, F.col("url"), markup=True)
    return doc_languages.unionByName(
        page_languages.withColumnRenamed("doc_id", "page_id"), True
    ).drop("doc")


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages seen in earlier documents, and report what was removed."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return build_dedup_report(docs, find_duplicate_spans(docs))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents containing at least half of a benchmark item, with the matching spans."""
    tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).drop("doc")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, score and base phrase positions."""
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(*BASE_PHRASES)
    )
    scanned_df = scan_licenses(read_corpus_table(spark, sf_dir, "documents"))
    return scanned_df.withColumn("base", base_detections).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    ).pieces()


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    folder = create_scratch_folder(spark)
    write_warc(read_corpus_table(spark, sf_dir, "pages"), folder)
    records = read_warc(spark, folder).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "payload_digest",
        "bigint(length(payload)) AS payload_bytes",
    )
    resolved_df = resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved_df.selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and checksum each one's token ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = create_scratch_folder(spark)
    write_token_files(docs, folder, tokenizer_path(EXPORT_TOKENIZER), EXPORT_END_ID)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
