import pytest

from tests.support import assert_rows, physical_plan
from tetralens.llm import documents
from tetralens.sources.scratch import materialize


@pytest.mark.parametrize(("bitmap_words", "scans"), [(2**10, 2), (1, 1)])
def test_saturated_bitmap_is_skipped_without_changing_results(
    spark, monkeypatch, bitmap_words, scans
):
    monkeypatch.setattr(documents, "BITMAP_WORDS", bitmap_words)
    left_df = spark.range(1_000).selectExpr("id", "nullif(id % 500, 0) AS key")
    right_df = materialize(
        spark.range(0, 500, 5).selectExpr("id AS key", "-id AS value")
    )
    expected = left_df.join(right_df, "key", "left").collect()

    joined_df = documents.sparse_left_join(left_df, right_df, "key")
    assert physical_plan(joined_df).count("Range (0, 1000") == scans
    assert_rows(joined_df, [tuple(row) for row in expected])

    candidate_ids = {
        row.id for row in documents.prefilter_by_key(left_df, right_df, "key").collect()
    }
    assert candidate_ids >= {row.id for row in expected if row.value is not None}
