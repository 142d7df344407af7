"""Span-level deduplication: remove text that already appears in an earlier document.

All texts are sketched in a single pass. Paragraphs are matched by MinHash banding and clustered,
and exact passages that cross paragraph boundaries are matched by their anchors. Texts are re-read
only to verify sketch collisions and, in the final step, to remove the duplicate spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm import paragraphs, passages
from tetralens.llm.batches import (
    coverage_mask,
    list_column,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    runs,
    segment_sums,
    as_utf8_bytes,
)
from tetralens.llm.documents import (
    DOC_KEY_SCHEMA,
    join_doc_results,
    doc_key,
    prefilter_by_key,
)
from tetralens.llm.minhash import Banding
from tetralens.llm.words import WordSpans
from tetralens.operators.python_tasks import Columns, map_batches
from tetralens.session import run_concurrently
from tetralens.sources.scratch import materialize, materialize_result

MIN_WORDS = 50
MIN_PARAGRAPH_WORDS = 20
SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    min_paragraph_words: int = MIN_PARAGRAPH_WORDS,
) -> DataFrame:
    """Return a materialized DataFrame with one row per document that has text to remove.

    There are two kinds of match:

    - a paragraph (line) of any length in the same connected component as one with a smaller
      ``doc_id``. Two paragraphs share an edge if the Jaccard similarity of their shingles is at
      least ``threshold``. Edges are detected with probability at least ``recall``, and exact
      duplicates are always detected.
    - a passage of at least ``min_words`` words that appears verbatim under a smaller ``doc_id``.

    Matches of at least ``min_paragraph_words`` words are removed. Shorter ones are removed only if
    adjacent or overlapping matches cover at least ``min_words`` words in total, so a common short
    line surrounded by new text is kept.

    The columns are the key ``doc``, the remaining ``text``, ``removed_words``, and
    ``removed_spans`` as half-open word ranges. Duplicates within a single id are kept, as are null
    and empty texts. Null ids sort last, and duplicate rows receive the same edits. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(doc_key(), as_utf8_bytes())
    banding = Banding.tuned(threshold, recall)
    return materialize_result(
        docs.sparkSession,
        lambda: _compute_edits(
            texts, min_words, min_paragraph_words, threshold, shingle_words, banding
        ),
    )


def build_dedup_report(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return ``doc_id``, remaining ``text``, ``removed_words`` and ``removed_spans`` per row."""
    return join_doc_results(docs, edits).selectExpr(
        "bigint(row.doc_id) AS doc_id",
        "coalesce(text, row.text) AS text",
        "zeroifnull(removed_words) AS removed_words",
        "coalesce(removed_spans, array()) AS removed_spans",
    )


def remove_duplicate_spans(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits from ``find_duplicate_spans``, dropping rows whose words are all removed."""
    edited_df = join_doc_results(docs, edits).where("text IS DISTINCT FROM ''")
    updated_row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    return edited_df.select(updated_row.alias("row")).select("row.*")


def _compute_edits(
    texts: DataFrame,
    min_words: int,
    min_paragraph_words: int,
    threshold: float,
    shingle_words: int,
    banding: Banding,
) -> DataFrame:
    def sketch_batch(rows: pa.RecordBatch, batch_texts: list[bytes]) -> Columns:
        words = WordSpans(batch_texts)
        paragraph_sketches = paragraphs.sketch_paragraphs(words, shingle_words, banding)
        return [rows["doc"], paragraph_sketches, passages.sketch_runs(words, min_words)]

    schema = f"{DOC_KEY_SCHEMA}, {paragraphs.SKETCH_SCHEMA}, {passages.SKETCH}"
    sketches = materialize(map_texts(texts, sketch_batch, schema))
    paragraph_search, passage_search = run_concurrently(
        texts.sparkSession,
        [
            lambda: paragraphs.ParagraphSearch.of(sketches),
            lambda: passages.PassageSearch.of(sketches, min_words),
        ],
    )
    candidate_spans = paragraph_search.spans_to_read().withColumn(
        "width", F.lit(shingle_words)
    )
    candidate_spans = candidate_spans.unionByName(
        passage_search.spans_to_read().withColumn("width", F.lit(min_words)), True
    )
    schema = f"{DOC_KEY_SCHEMA}, start int, item bigint, hashes array<bigint>"
    window_hashes = materialize(
        map_texts(
            _join_spans(texts, _collect_spans_by_doc(candidate_spans)),
            _hash_windows,
            schema,
        )
    )
    paragraph_spans, passage_spans = run_concurrently(
        texts.sparkSession,
        [
            lambda: paragraph_search.repeats(
                window_hashes.where("item IS NOT NULL"), threshold
            ),
            lambda: passage_search.repeats(window_hashes.where("item IS NULL")),
        ],
    )
    spans_to_remove = _filter_spans_by_length(
        _collect_spans_by_doc(paragraph_spans.union(passage_spans)),
        min_paragraph_words,
        min_words,
    )
    spans_field = "removed_spans array<struct<start: int, end: int>>"
    schema = f"{DOC_KEY_SCHEMA}, text binary, removed_words bigint, {spans_field}"
    edited_df = map_texts(_join_spans(texts, spans_to_remove), _remove_spans, schema)
    return edited_df.withColumn("text", F.col("text").cast("string"))


def _collect_spans_by_doc(spans: DataFrame) -> DataFrame:
    """Collect each ``doc``'s distinct ``spans`` into an array, bounded by the text length."""
    span = F.struct(*[name for name in spans.columns if name != "doc"])
    return spans.groupBy("doc").agg(F.collect_set(span).alias("spans"))


def _filter_spans_by_length(
    spans_by_doc: DataFrame, min_span_words: int, min_merged_words: int
) -> DataFrame:
    """Keep spans that reach ``min_span_words`` individually or ``min_merged_words`` when merged."""

    def filter_batch(rows: pa.RecordBatch) -> Columns:
        spans = rows["spans"].flatten()
        row_indices = rows["spans"].value_parent_indices().to_numpy()
        # Word positions fit in 31 bits, so spans from different documents never merge.
        starts, ends = (
            spans.field(name).to_numpy() + (row_indices << 32)
            for name in ("start", "end")
        )
        running_max_end = np.maximum.accumulate(ends)
        run_starts, run_lengths = runs(np.cumsum(starts > np.roll(running_max_end, 1)))
        merged_lengths = np.repeat(
            running_max_end[run_starts + run_lengths - 1] - starts[run_starts],
            run_lengths,
        )
        keep_mask = (ends - starts >= min_span_words) | (
            merged_lengths >= min_merged_words
        )
        offsets = sizes_to_offsets(
            np.bincount(row_indices[keep_mask], minlength=len(rows))
        )
        return [rows["doc"], list_column(offsets, spans.filter(keep_mask))]

    sorted_spans = spans_by_doc.withColumn("spans", F.sort_array("spans"))
    schema = f"{DOC_KEY_SCHEMA}, spans array<struct<start: int, end: int>>"
    return map_batches(
        sorted_spans, lambda rows: map(filter_batch, rows), schema
    ).where("size(spans) > 0")


def _join_spans(texts: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    """Deduplicate texts by ``doc`` and inner join them to their span arrays."""
    spans_by_doc = materialize(spans_by_doc)
    row_number = F.expr("row_number() OVER (PARTITION BY doc ORDER BY doc)")
    deduplicated_df = (
        prefilter_by_key(texts, spans_by_doc, "doc")
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    return deduplicated_df.drop("copy").join(spans_by_doc, "doc")


def _flatten_spans(
    rows: pa.RecordBatch, words: WordSpans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its batch-relative start and end word indices."""
    spans = rows["spans"].flatten()
    row_indices = rows["spans"].value_parent_indices().to_numpy()
    starts, ends = (
        spans.field(name).to_numpy() + words.offsets[row_indices]
        for name in ("start", "end")
    )
    return row_indices, starts, ends


def _hash_windows(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
    words = WordSpans(texts)
    spans = rows["spans"].flatten()
    row_indices, starts, ends = _flatten_spans(rows, words)
    widths = spans.field("width").to_numpy()
    window_counts = ends - starts - widths + 1
    window_starts = concat_ranges(starts, window_counts)
    hashes = words.rolling.between(
        window_starts, window_starts + np.repeat(widths, window_counts)
    ).view(np.int64)
    hashes_by_span = list_column(sizes_to_offsets(window_counts), hashes)
    return [
        rows["doc"].take(row_indices),
        spans.field("start"),
        spans.field("item"),
        hashes_by_span,
    ]


def _remove_spans(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
    words = WordSpans(texts)
    is_removed = coverage_mask(*_flatten_spans(rows, words)[1:], len(words))
    run_starts, run_lengths = runs(2 * words.owners + is_removed)
    starts = run_starts[is_removed[run_starts]]
    ends = (run_starts + run_lengths)[is_removed[run_starts]]
    span_offsets = np.searchsorted(starts, words.offsets)
    remaining_texts = [
        _build_remaining_text(words, text_index, starts[lo:hi], ends[lo:hi])
        for text_index, (lo, hi) in enumerate(
            zip(span_offsets[:-1], span_offsets[1:], strict=True)
        )
    ]
    removed_counts = segment_sums(is_removed, words.offsets)
    return [
        rows["doc"],
        remaining_texts,
        removed_counts,
        words.spans_by_text(starts, ends),
    ]


def _build_remaining_text(
    words: WordSpans, text_index: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Join the kept segments with a newline if the removed gap contained one, otherwise a space."""
    parts, cursor = [], words.text_starts[text_index]
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if start > words.offsets[text_index]:
            parts.append(words.buffer[cursor : words.ends[start - 1]])
        if end == words.offsets[text_index + 1]:
            return b"".join(parts)
        cursor = words.starts[end]
        if parts:
            parts.append(
                b"\n" if b"\n" in words.buffer[words.ends[start - 1] : cursor] else b" "
            )
    return b"".join(
        [*parts, words.buffer[cursor : words.text_starts[text_index + 1] - 1]]
    )
