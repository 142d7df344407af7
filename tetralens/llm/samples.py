"""Size-bounded stratified sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralens.llm.batches import as_utf8_bytes
from tetralens.operators.frames import create_literal_df
from tetralens.operators.ranking import top_k
from tetralens.sources.scratch import materialize

MAX_LABELS = 256

# Shorter texts count as this many bytes, so the byte budget also bounds the row count.
_MIN_TEXT_BYTES = 64


def sample_by_label(
    docs: DataFrame, label_col: str, max_bytes: int, among: DataFrame | None = None
) -> tuple[list[str], DataFrame]:
    """Sample distinct, non-empty texts, splitting the ``max_bytes`` budget equally across labels.

    Returns the label list, limited to the ``MAX_LABELS`` labels with the most text, and
    ``label, text`` rows where ``label`` is an index into that list. ``among`` restricts sampling
    to its ``doc_id`` values. Texts are selected in hash order, so the result is independent of
    partitioning and row order.
    """
    labelled_df = docs.select(
        "doc_id", F.col(label_col).cast("string").alias("name"), as_utf8_bytes()
    )
    labelled_df = labelled_df.where("name IS NOT NULL AND text != X''").withColumn(
        "draw", F.xxhash64("text")
    )
    size = F.greatest(F.length("text"), F.lit(_MIN_TEXT_BYTES)).alias("size")
    candidates = labelled_df.select("doc_id", "name", "draw", size).where(
        F.col("size") <= max_bytes
    )
    if among is not None:
        candidates = candidates.join(among.select("doc_id"), "doc_id", "semi")
    candidates = materialize(candidates.drop("doc_id").distinct())
    label_sizes_df = candidates.groupBy("name").agg(F.sum("size").alias("bytes"))
    bytes_by_label = dict(
        top_k(label_sizes_df, "bytes", ["name"], MAX_LABELS).collect()
    )
    labels = sorted(bytes_by_label)
    label_budget = max_bytes // max(len(bytes_by_label), 1)
    # Sort only the hash range expected to hold twice a label's budget, however large the label is.
    hash_cutoffs = [
        (name, min(2**65 * label_budget // bytes_by_label[name], 2**64 - 1) - 2**63)
        for name in labels
    ]
    cutoffs_df = create_literal_df(
        docs.sparkSession, hash_cutoffs, "name string, last_draw bigint"
    )
    sampled_keys = (
        candidates.join(F.broadcast(cutoffs_df), "name")
        .where(f"draw <= last_draw AND size <= {label_budget}")
        .withColumn(
            "spent", F.sum("size").over(Window.partitionBy("name").orderBy("draw"))
        )
        .where(F.col("spent") <= label_budget)
        .select("name", "draw")
    )
    sampled_df = labelled_df.join(F.broadcast(sampled_keys), ["name", "draw"], "semi")
    return (
        labels,
        sampled_df.select(
            label_index(labels, "name").alias("label"), "text"
        ).distinct(),
    )


def label_index(labels: list[str], column: str) -> Column:
    """Return the zero-based index of the column's value in ``labels``, or -1 if null or absent."""
    label_array = F.lit(labels).cast("array<string>")
    return (
        F.zeroifnull(F.array_position(label_array, F.col(column).cast("string"))).cast(
            "int"
        )
        - 1
    )
