"""Pack tokenized documents into training sequences with minimal padding and document splitting."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tetralens.llm.batches import binary_column, map_texts, concat_ranges, as_utf8_bytes
from tetralens.llm.documents import doc_id, prefilter_by_key
from tetralens.llm.packing_plan import Pattern, plan_sequences
from tetralens.llm.tokenizing import broadcast_encoder
from tetralens.operators.frames import create_literal_df
from tetralens.operators.ordering import with_row_numbers, with_running_sums
from tetralens.operators.python_tasks import Columns
from tetralens.sources.scratch import materialize

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
# Chunks that tie on these sort keys are identical, so tie-breaking doesn't affect the result.
_CHUNK_ORDER = ["doc_id", "start", "ids_crc32", "chunk"]


@dataclass(frozen=True)
class PackingResult:
    """Materialized token ``chunks`` and the ``placements`` that map their pieces to sequences."""

    chunks: DataFrame
    placements: DataFrame
    window: int

    def pieces(self) -> DataFrame:
        """Return each piece's position in its document and sequence, and its token id checksum.

        The columns are ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
        """
        unsplit_df = self.placements.where("ids_crc32 IS NOT NULL")
        split_df = self.placements.where("ids_crc32 IS NULL")
        checksummed_df = _attach_token_ids(
            split_df, prefilter_by_key(self.chunks, split_df, "chunk")
        )
        return unsplit_df.select(*_PIECE_COLUMNS).union(checksummed_df.drop("ids"))

    def pieces_with_ids(self) -> DataFrame:
        """Return the pieces with their token ``ids`` as little-endian unsigned 32-bit integers."""
        return _attach_token_ids(self.placements, self.chunks)

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each ``sequence_id`` with its pieces' ``doc_ids`` and ``lengths``, and ``ids``.

        Token ids are padded to the window size, unless the token count is a power of two and
        therefore already fits a batch with a shorter sequence length.
        """
        pieces = F.array_sort(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        grouped_df = (
            self.pieces_with_ids()
            .groupBy("sequence_id")
            .agg(pieces.alias("pieces"), F.sum("length").alias("used"))
        )
        ids = F.expr(
            "aggregate(pieces.ids, X'', (before, next) -> concat(before, next))"
        )
        padded_bytes = F.expr(f"int(4 * IF(bit_count(used) = 1, used, {self.window}))")
        return grouped_df.select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    max_depth: int = 3,
    max_size_bins: int = 256,
    min_fill: float = 0.97,
) -> PackingResult:
    """Tokenize each row, append ``end_id``, and pack into sequences of at most ``window`` tokens.

    Each token is placed in exactly one sequence. Long documents are split into full windows plus a
    remainder. Chunk lengths are rounded up into at most ``max_size_bins`` bins, and
    ``plan_sequences`` combines up to ``max_depth`` chunks. If a sequence's fill ratio would be
    below ``min_fill``, its chunks are concatenated and re-split instead. With ``min_fill=0``, a
    document that fits in one window is never split.

    Every row is packed, including rows with a null or duplicate id. A null or empty text yields
    only ``end_id``. Other columns are ignored, and empty input produces no sequences. The result
    is independent of input partitioning.
    """
    bin_width = -(-window // max_size_bins)
    capacity = window // bin_width
    chunks = materialize(_tokenize_into_chunks(docs, tokenizer_file, end_id, window))
    size_bin = F.expr(
        f"int(least((length + {bin_width - 1}) DIV {bin_width}, {capacity}))"
    )
    binned_df = chunks.drop("ids").withColumn("size", size_bin)
    histogram = np.zeros(capacity + 1, np.int64)
    for chunk_size, count in binned_df.groupBy("size").count().collect():
        histogram[chunk_size] = count
    plan = plan_sequences(histogram, max_depth)
    accepted_plan = {
        sizes: count
        for sizes, count in plan.items()
        if sum(sizes) >= min_fill * capacity
    }
    assignments_df = materialize(_seat(binned_df, accepted_plan))
    sequence_window = Window.partitionBy("sequence_id").orderBy("seat")
    planned_df = assignments_df.where("sequence_id IS NOT NULL").withColumns(
        {
            "offset": F.sum("length").over(sequence_window) - F.col("length"),
            "skip": F.lit(0),
        }
    )
    fallback_df = _pack_contiguously(
        assignments_df.where("sequence_id IS NULL"),
        int(sum(accepted_plan.values())),
        window,
    )
    return PackingResult(
        chunks,
        materialize(planned_df.select(fallback_df.columns).union(fallback_df)),
        window,
    )


def _attach_token_ids(placements: DataFrame, chunks: DataFrame) -> DataFrame:
    ids = F.expr("substring(ids, int(4 * skip + 1), int(4 * length))")
    joined_df = placements.join(chunks.select("chunk", "ids"), "chunk")
    return joined_df.withColumn("ids_crc32", F.crc32(ids)).select(
        *_PIECE_COLUMNS, ids.alias("ids")
    )


def _tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batch(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
        ids, offsets = get_encoder().encode(texts, end_id)
        token_counts = np.diff(offsets)
        chunk_counts = -(-token_counts // window)
        row_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        chunk_offsets = np.append(offsets[row_indices] + starts, len(ids))
        chunk_tokens = binary_column(chunk_offsets, ids)
        return [
            rows["doc_id"].take(row_indices),
            starts,
            np.diff(chunk_offsets),
            token_counts[row_indices],
            chunk_tokens,
        ]

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(
        docs.select(doc_id(), as_utf8_bytes()), tokenize_batch, schema
    ).withColumns(
        {"ids_crc32": F.crc32("ids"), "chunk": F.monotonically_increasing_id()}
    )


def _seat(binned_df: DataFrame, plan: dict[Pattern, int]) -> DataFrame:
    """Rank chunks within each size bin and assign rank ranges to the slots of each pattern."""
    slots = []
    assigned_counts = Counter()
    first_sequence_id = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for slot, size in enumerate(pattern):
            slots.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    num_sequences,
                    first_sequence_id,
                    slot,
                )
            )
            assigned_counts[size] += num_sequences
        first_sequence_id += num_sequences
    schema = (
        "seat_size int, first_rank long, repeats long, first_sequence long, seat int"
    )
    # Safe to broadcast: the slot count is bounded by the number of size bins, not of chunks.
    slots_df = F.broadcast(create_literal_df(binned_df.sparkSession, slots, schema))
    ranked_df = with_row_numbers(binned_df, _CHUNK_ORDER, "rank", ["size"])
    join_condition = F.expr(
        "size = seat_size AND rank >= first_rank AND rank < first_rank + repeats"
    )
    sequence_id = F.expr("first_sequence + rank - first_rank AS sequence_id")
    return ranked_df.join(slots_df, join_condition, "left").select(
        *binned_df.columns, "seat", sequence_id
    )


def _pack_contiguously(
    chunks: DataFrame, first_sequence_id: int, window: int
) -> DataFrame:
    offsets_df = with_running_sums(chunks, _CHUNK_ORDER, ["length"]).selectExpr(
        "*", "running_length - length AS head", "running_length AS tail"
    )
    window_index_expr = (
        f"explode(sequence(head DIV {window}, (tail - 1) DIV {window})) AS number"
    )
    pieces = offsets_df.selectExpr("*", window_index_expr).selectExpr(
        "*",
        f"greatest(head, number * {window}) AS piece_head",
        f"least(tail, (number + 1) * {window}) AS piece_tail",
    )
    return pieces.selectExpr(
        "chunk",
        "piece_head - head AS skip",
        "doc_id",
        "start + piece_head - head AS start",
        "piece_tail - piece_head AS length",
        "IF(piece_head = head AND piece_tail = tail, ids_crc32, NULL) AS ids_crc32",
        "doc_tokens",
        f"{first_sequence_id} + number AS sequence_id",
        f"piece_head % {window} AS offset",
    )
