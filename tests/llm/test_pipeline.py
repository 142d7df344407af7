"""End-to-end tests for the corpus pipeline, using a synthetic corpus and benchmark."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.llm.test_packing import validate_packed_sequences
from tetralens.operators.frames import create_literal_df
from tetralens.sources.scratch import materialize

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 25)
CLEAN_DOCS = {
    n: generate_text(n, 100, language) for n, language in enumerate(["en", "de"] * 30)
}
DEFECTIVE_DOCS = {
    100: "бу ки ло ме на по ру са ти",
    101: CLEAN_DOCS[0].upper(),
    102: f"{generate_text('first', 80)} one {PASSAGE}",
    103: f"{generate_text('second', 80)} two {PASSAGE}",
    104: f"{generate_text('third', 80)} {ITEM}",
}


def write_corpus(spark, corpus_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    items = create_literal_df(spark, [(1, ITEM)], "item_id bigint, text string")
    items.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    labeled_rows = [
        (n, text, ["en", "de"][n % 2], f"src{n % 3}") for n, text in CLEAN_DOCS.items()
    ]
    edge_cases = [row for row in edge_case_rows() if row[0] != 9_101]
    corpus_dir = write_corpus(
        spark, tmp_path, [*labeled_rows, *DEFECTIVE_DOCS.items(), *edge_cases]
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    expected = CLEAN_DOCS | DEFECTIVE_DOCS
    expected_updates = {
        "language_id": lambda: expected.pop(100),
        "simhash_near_dedup": lambda: expected.pop(101),
        "substring_dedup": lambda: expected.update(
            {103: f"{generate_text('second', 80)} two"}
        ),
        "benchmark_decontamination": lambda: expected.pop(104),
    }
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_updates)
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
        rows = docs.collect()
        expected_updates[name]()
        assert docs.dtypes == input_dtypes
        assert {
            row.doc_id: row.text for row in rows if row.doc_id in range(1_000)
        } == expected
        assert all(row.n_chars == len(row.text) > 0 for row in rows)
    texts = {row.doc_id: row.text for row in rows}
    assert len(texts) == len(rows) and {None, 9_010, 9_100} <= set(texts)
    validate_packed_sequences(
        pack_stage(spark, docs, corpus_dir).collect(), texts, 2048
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert "sequence_id" in pieces.columns and pieces.collect() == []
