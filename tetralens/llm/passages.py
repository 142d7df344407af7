"""Find exact duplicate passages, whether within a paragraph or spanning several.

Each sliding window of words gets one MinHash value, its *anchor*, so identical windows always
collide (winnowing; Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor
and form a *run*, and only the runs are shuffled. A run identical to the first run with the same
anchor is a confirmed duplicate. Windows are compared individually only where runs differ.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import runs
from tetralens.llm.documents import prefilter_by_key
from tetralens.llm.words import WordSpans
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

SKETCH = "runs array<struct<start: int, end: int, anchor: bigint, content: bigint>>"


def sketch_runs(words: WordSpans, width: int) -> pa.Array:
    """Return the span, anchor and content hash of each run of ``width``-word windows, per text."""
    shingle_words = max(width // 3, 1)
    window_starts, _ = words.windows(width)
    anchors = _sliding_minimum(
        words.rolling.windows(shingle_words), width - shingle_words + 1
    )
    anchors = anchors[window_starts]
    run_starts, run_lengths = runs(
        anchors + words.owners[window_starts].view(np.uint64)
    )
    starts = window_starts[run_starts]
    ends = window_starts[run_starts] + run_lengths + width - 1
    content_hashes = words.rolling.between(starts, ends)
    return words.spans_by_text(
        starts,
        ends,
        anchor=anchors[run_starts].view(np.int64),
        content=content_hashes.view(np.int64),
    )


@dataclass(frozen=True)
class PassageSearch:
    """Runs whose anchor occurs under multiple ids; ``settled`` marks the confirmed duplicates."""

    shared_runs: DataFrame
    width: int

    @classmethod
    def of(cls, sketches: DataFrame, width: int) -> "PassageSearch":
        """Aggregate by anchor to find its first run, then compare every run against it."""
        all_runs = sketches.selectExpr("doc", "inline(runs)")
        shared_anchors = materialize(
            all_runs.groupBy("anchor")
            .agg(
                F.expr("min(doc.id) AS first_id"),
                F.expr("max(doc.id) AS last_id"),
                F.expr("min_by(content, doc.id) AS first_content"),
                F.expr("min(content) != max(content) AS varied"),
            )
            .where("first_id < last_id")
            .drop("last_id")
        )
        candidates = prefilter_by_key(all_runs, shared_anchors, "anchor")
        shared_runs = (
            lookup_join(candidates, shared_anchors, ["anchor"], keys_like=all_runs)
            .withColumn(
                "settled", F.expr("doc.id > first_id AND content = first_content")
            )
            .where("settled OR varied")
        )
        return cls(
            materialize(shared_runs.select("doc", "start", "end", "settled")), width
        )

    def spans_to_read(self) -> DataFrame:
        """Return the runs that still need verification as ``doc, start, end``."""
        return self.shared_runs.where("NOT settled").drop("settled")

    def repeats(self, window_hashes: DataFrame) -> DataFrame:
        """Return ``doc, start, end`` for all windows that also occur under a smaller id.

        The spans may overlap. ``window_hashes`` holds the window ``hashes`` for each span from
        ``spans_to_read``.
        """
        windows = window_hashes.selectExpr(
            "doc", "start", "posexplode(hashes) AS (shift, content)"
        )
        first_ids = materialize(
            windows.groupBy("content")
            .agg(F.expr("min(doc.id) AS first_id"), F.expr("max(doc.id) AS last_id"))
            .where("first_id < last_id")
            .drop("last_id")
        )
        duplicate_windows = (
            lookup_join(
                prefilter_by_key(windows, first_ids, "content"), first_ids, ["content"]
            )
            .where("doc.id > first_id")
            .selectExpr(
                "doc", "start + shift AS start", f"start + shift + {self.width} AS end"
            )
        )
        return (
            self.shared_runs.where("settled").drop("settled").union(duplicate_windows)
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
