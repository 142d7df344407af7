"""Exact, sharded word n-gram counts for Kneser-Ney models of any size.

Every n-gram, including the empty one, has five count fields (``tallies``). The first is its count:
the number of occurrences for the highest order, otherwise the continuation count (the number of
distinct preceding words). The rest describe it as a context: the total count of the n-grams that
extend it by one word, and how many of those have a count of 1, 2 and 3 or more.

N-grams are many times larger than their source text, so they are shuffled as packed arrays, a few
shards at a time. Each finished shard is a Parquet file with delta-encoded hashes and
dictionary-encoded count rows, since few of those rows are distinct.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import (
    binary_column,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    runs,
)
from tetralens.llm.hashes import ODD_MULTIPLIER, mix64
from tetralens.llm.words import WordSpans
from tetralens.operators.frames import union_all
from tetralens.operators.python_tasks import Batches, Columns, map_batches
from tetralens.sources.filesystem import qualify_path
from tetralens.sources.scratch import materialize_result, release, create_scratch_folder
from tetralens.sources.task_files import new_file, open_file

COUNT_FIELDS = ("count", "total", "ones", "twos", "more")

# Maximum number of passes over the texts. Each pass frees its shuffle data before the next begins.
MAX_PASSES = 12
MIN_PASS_SHARDS = 8
# Approximate space a shard needs while it is being counted, as a multiple of its final size.
_COUNTING_SPACE_FACTOR = 4

_START, _END = 1, 0
_PREFIX, _SUFFIX = 0, 1
# Each lower order gets the shard count of the two highest orders divided by this value.
_LOW_ORDER_SHARD_DIVISOR = 3
_BUFFER_RECORDS = 2**20
_BLOCK_RECORDS = 2**13
_PACKED_SCHEMA = "shard int, packed binary"
_COUNTED_SCHEMA = f"{_PACKED_SCHEMA}, model int, n int, count int, ngrams bigint"
_SHARD_ARROW_SCHEMA = pa.schema(
    [("key", pa.int64(), False), ("tallies", pa.binary(), False)]
)


class Tokens:
    """Concatenated tokens of a batch of texts, each padded with start markers and one end marker.

    ``keys[n]`` holds the hash of the n-gram ending at each position. The model id only flips the
    low bits of the hash. ``real`` lists the positions of words and end markers. If ``longest`` is
    given, only n-grams up to that length are hashed.
    """

    def __init__(
        self,
        words: WordSpans,
        model_ids: np.ndarray,
        order: int,
        longest: int | None = None,
    ) -> None:
        token_hashes, self.offsets = words.with_end_marks(words.hashes, _END)
        sizes = words.counts + 1 + order
        self.real = concat_ranges(
            sizes_to_offsets(sizes)[:-1] + order, words.counts + 1
        )
        self.models = np.repeat(model_ids.astype(np.uint32), sizes)
        self.words = np.full(len(self.models), _START, np.uint64)
        self.words[self.real] = token_hashes
        hashes = np.full(len(self.words), ODD_MULTIPLIER)
        self.keys = [hashes ^ self.models]
        for _ in range(order if longest is None else longest):
            hashes = _extend_hash(np.roll(hashes, 1), self.words)
            self.keys.append(hashes ^ self.models)


@dataclass(frozen=True)
class NgramShards:
    """Storage layout of the n-gram counts. The two highest orders share the first ``width`` shards."""

    folder: str
    order: int
    width: int

    def of_order(self, n: int) -> range:
        """Return the range of shards that hold n-grams of length ``n``."""
        if n >= self.order - 1:
            return range(self.width)
        num_shards = math.ceil(self.width / _LOW_ORDER_SHARD_DIVISOR)
        start = self.width + (self.order - 2 - n) * num_shards
        return range(start, start + (num_shards if n else 1))

    def locate(self, n: int, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram below the highest order. It is the same for all models."""
        shards = self.of_order(n)
        shard_offsets = (keys >> np.uint64(32)) * np.uint64(len(shards)) >> np.uint64(
            32
        )
        return shards.start + shard_offsets.astype(np.int32)

    def read(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read a shard's signed keys (ascending), their dictionary indices, and the distinct count rows."""
        with open_file(f"{self.folder}/{shard}.parquet") as file:
            table = pq.ParquetFile(file, read_dictionary=["tallies"]).read(
                use_threads=False
            )
        encoded_counts = table["tallies"].combine_chunks()
        return (
            table["key"].to_numpy(),
            encoded_counts.indices.to_numpy(),
            unpack_counts(encoded_counts.dictionary),
        )

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard. This is idempotent: a retried task rewrites the same file."""
        keys = keys.view(np.int64)
        sort_order = np.argsort(keys)
        offsets = np.arange(len(keys) + 1) * len(COUNT_FIELDS)
        packed_counts = binary_column(offsets, counts.take(sort_order, 0).ravel())
        table = pa.table(
            [keys.take(sort_order), packed_counts], schema=_SHARD_ARROW_SCHEMA
        )
        encoding_options = {
            "use_dictionary": ["tallies"],
            "column_encoding": {"key": "DELTA_BINARY_PACKED"},
        }
        with new_file(f"{self.folder}/{shard}.parquet") as file:
            pq.write_table(
                table,
                file,
                compression="zstd",
                write_statistics=False,
                **encoding_options,
            )


def count_ngrams(
    texts: DataFrame, order: int, entries_per_shard: int
) -> tuple[NgramShards, dict[tuple[int, int], np.ndarray]]:
    """Count the n-grams in ``text``, grouped by ``model``. The input is scanned several times.

    Also returns the count-of-counts for each model and n: how many n-grams have a count of 0, 1, 2,
    3, 4 and 5 or more.
    """
    spark = texts.sparkSession
    width = _count_tokens(texts) * order // entries_per_shard + 1
    shards = NgramShards(
        qualify_path(spark, create_scratch_folder(spark)), order, width
    )
    materialized_dfs: list[DataFrame] = []
    run_pass = partial(_count_highest_orders, texts, shards)
    for n in range(order - 1, -1, -1):
        shard_ranges = _plan_passes(shards.of_order(n), first=not materialized_dfs)
        pass_dfs = [
            materialize_result(spark, partial(run_pass, shard_range))
            for shard_range in shard_ranges
        ]
        materialized_dfs += pass_dfs
        records = (
            union_all(pass_dfs).where("packed IS NOT NULL").select("shard", "packed")
        )
        run_pass = partial(_finish, records, shards, n=n - 1)
    count_of_counts: dict[tuple[int, int], np.ndarray] = {}
    totals_df = (
        union_all(materialized_dfs)
        .where("ngrams > 0")
        .groupBy("model", "n", "count")
        .sum("ngrams")
    )
    for model, n, count, num_ngrams in totals_df.collect():
        count_of_counts.setdefault((model, n), np.zeros(6, np.int64))[
            count
        ] = num_ngrams
    release(*materialized_dfs)
    return shards, count_of_counts


def pack_by_shard(
    shard_ids: np.ndarray, values: np.ndarray, order: np.ndarray | None = None
) -> Columns:
    """Pack the values into one row per distinct shard id, preserving their relative order.

    ``order`` is an optional precomputed stable argsort of ``shard_ids``.
    """
    if order is None:
        # NumPy sorts narrow integers in linear time.
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))),
            kind="stable",
        )
    starts, _ = runs(shard_ids.take(order))
    offsets = np.append(starts, len(shard_ids)) * values.itemsize
    return shard_ids[order[starts]], binary_column(
        offsets, values.take(order).view(np.uint8)
    )


def argsort_by_leading_bits(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort hashes by their leading bits. A plain sort is much faster than argsort."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    indexed_keys = keys & ~index_mask
    indexed_keys |= np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    indexed_keys &= index_mask
    return indexed_keys.view(np.int64)


def groups(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Group batches by a sorted column, yielding each value with an iterator over its batch slices."""
    slices = (
        batch.slice(start, count)
        for batch in batches
        for start, count in zip(*runs(batch[column].to_numpy()), strict=True)
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())


def unpack(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Decode the packed values of a binary column into one flat array, skipping nulls."""
    non_null = pc.drop_null(column)
    buffers = []
    for chunk in (
        non_null.chunks if isinstance(non_null, pa.ChunkedArray) else [non_null]
    ):
        chunk = chunk.cast(pa.large_binary())
        if len(chunk):
            _, offsets, values = chunk.buffers()
            start, end = np.frombuffer(offsets, np.int64)[
                [chunk.offset, chunk.offset + len(chunk)]
            ]
            buffers.append(values[start:end])
    return np.frombuffer(buffers[0] if len(buffers) == 1 else b"".join(buffers), dtype)


def unpack_counts(column: pa.Array) -> np.ndarray:
    """Decode a shard's packed counts into a matrix with one column per count field."""
    return unpack(column, np.float32).reshape(-1, len(COUNT_FIELDS))


def _plan_passes(shards: range, first: bool) -> Iterator[range]:
    """Yield the shard range of each pass.

    The ``first`` order processed can run larger passes, using the space its unwritten shards will need.
    """
    min_size = max(MIN_PASS_SHARDS, math.ceil(len(shards) / MAX_PASSES))
    while shards:
        size = (
            max(min_size, len(shards) // _COUNTING_SPACE_FACTOR) if first else min_size
        )
        yield shards[:size]
        shards = shards[size:]


def _count_tokens(texts: DataFrame) -> int:
    counts_df = map_texts(
        texts, lambda _, chunk: [[len(WordSpans(chunk)) + len(chunk)]], "tokens bigint"
    )
    total_df = materialize_result(
        texts.sparkSession, lambda: counts_df.agg(F.sum("tokens").alias("n"))
    )
    num_tokens = total_df.first().n or 0
    release(total_df)
    return num_tokens


def _count_highest_orders(
    texts: DataFrame, shards: NgramShards, part: range
) -> DataFrame:
    """Count and write the ``part`` shards of the two highest orders.

    Each window is routed to both the shard of its prefix and the shard of its suffix.
    """
    order = shards.order

    def partition_windows(batch: pa.RecordBatch, chunk: list[bytes]) -> Columns:
        tokens = Tokens(
            WordSpans(chunk), batch["model"].to_numpy(), order, longest=order - 1
        )
        shard_ids = shards.locate(order - 1, tokens.keys[-1])
        in_pass = (shard_ids >= part.start) & (shard_ids < part.stop)
        routed = []
        for side, lag in ((_PREFIX, 1), (_SUFFIX, 0)):
            ends = tokens.real.take(np.flatnonzero(in_pass.take(tokens.real - lag)))
            first_indices, inverse = _unique_hashes(
                _extend_hash(tokens.keys[-1][ends - 1], tokens.words[ends])
            )
            ends = ends.take(first_indices)
            sides = np.full(len(first_indices), side)
            routed.append((ends, shard_ids[ends - lag], np.bincount(inverse), sides))
        ends, shard_ids, counts, sides = map(np.concatenate, zip(*routed, strict=True))
        windows = np.empty(len(ends), _window_dtype(order))
        for lag, words in enumerate(windows["words"].T[::-1]):
            words[:] = tokens.words.take(ends - lag)
        windows["tallies"][:, 0] = counts
        windows["model"], windows["side"] = tokens.models.take(ends), sides
        return pack_by_shard(shard_ids, windows)

    return _finish(
        map_texts(texts, partition_windows, _PACKED_SCHEMA), shards, part, order - 1
    )


def _finish(records: DataFrame, shards: NgramShards, part: range, n: int) -> DataFrame:
    """Aggregate and write n-gram shards. Returns the records for order n - 1 and the count-of-counts."""

    def write_shards(batches: Batches) -> Iterator[Columns]:
        for shard, shard_batches in groups(batches, "shard"):
            if n == shards.order - 1:
                records_by_order = _derive_highest_orders(
                    _aggregate_batches(shard_batches, _window_dtype(n + 1))
                )
            else:
                records_by_order = [_aggregate_batches(shard_batches, _ngram_dtype(n))]
            keys = np.concatenate([_record_keys(ngrams) for ngrams in records_by_order])
            shards.write(shard, keys, _concat_counts(records_by_order))
            for ngrams in records_by_order:
                count_of_counts = _count_of_counts(ngrams)
                yield [*[[None] * len(count_of_counts[0])] * 2, *count_of_counts]
            if n:
                observed = _filter_records(
                    records_by_order[0], records_by_order[0]["tallies"][:, 0] > 0
                )
                lower_order = _derive_lower_order(observed, observed)
                shard_ids, packed = pack_by_shard(
                    shards.locate(n - 1, _record_keys(lower_order)), lower_order
                )
                yield [shard_ids, packed, *[[None] * len(shard_ids)] * 4]

    # Add a placeholder row per shard so that empty shards are written too.
    placeholders_df = records.sparkSession.range(
        part.start, part.stop, 1, 1
    ).selectExpr("int(id) AS shard")
    pass_records_df = records.where(F.col("shard").between(part.start, part.stop - 1))
    partitioned_df = pass_records_df.unionByName(placeholders_df, True).repartitionById(
        len(part), F.col("shard") - part.start
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("shard"), write_shards, _COUNTED_SCHEMA
    )


def _derive_highest_orders(windows: np.ndarray) -> list[np.ndarray]:
    suffix_windows = _filter_records(windows, windows["side"] == _SUFFIX)
    windows = _filter_records(windows, windows["side"] == _PREFIX)
    return [_derive_lower_order(windows, suffix_windows), suffix_windows]


def _derive_lower_order(
    prefix_sources: np.ndarray, suffix_sources: np.ndarray
) -> np.ndarray:
    """Compute the counts that distinct n-grams contribute to their prefixes and suffixes."""
    prefixes = prefix_sources["words"].T[:-1]
    suffixes = suffix_sources["words"].T[1:]
    model_ids = np.append(prefix_sources["model"], suffix_sources["model"])
    words = [np.append(*columns) for columns in zip(prefixes, suffixes, strict=True)]
    first_indices, inverse = _unique_hashes(_hash_ngrams(words, model_ids))
    lower_order = np.empty(len(first_indices), _ngram_dtype(len(words)))
    lower_order["model"] = model_ids.take(first_indices)
    for output_column, column in zip(lower_order["words"].T, words, strict=True):
        output_column[:] = column.take(first_indices)
    counts = prefix_sources["tallies"][:, 0].copy()
    prefix_ids, suffix_ids = np.split(inverse, [len(counts)])
    extension_counts = np.bincount(
        3 * prefix_ids + np.minimum(counts, 3) - 1, minlength=3 * len(first_indices)
    )
    lower_order["tallies"][:, 0] = np.bincount(suffix_ids, minlength=len(first_indices))
    lower_order["tallies"][:, 1] = np.bincount(prefix_ids, counts, len(first_indices))
    lower_order["tallies"][:, 2:] = extension_counts.reshape(-1, 3)
    return lower_order


def _aggregate_batches(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> np.ndarray:
    """Aggregate records incrementally, so duplicates of a hot key don't accumulate in memory."""
    buffer = bytearray()
    max_bytes = _BUFFER_RECORDS * dtype.itemsize
    for batch in batches:
        buffer += unpack(batch["packed"], np.uint8).data
        if len(buffer) > max_bytes:
            buffer = bytearray(
                _aggregate_records(np.frombuffer(buffer, dtype)).view(np.uint8)
            )
            max_bytes = max(max_bytes, 2 * len(buffer))
    return _aggregate_records(np.frombuffer(buffer, dtype))


def _aggregate_records(records: np.ndarray) -> np.ndarray:
    keys = _record_keys(records)
    if "side" in records.dtype.names:
        keys = _extend_hash(keys, records["side"])
    first_indices, inverse = _unique_hashes(keys)
    aggregated = records.take(first_indices)
    for sums, counts in zip(aggregated["tallies"].T, records["tallies"].T, strict=True):
        sums[:] = np.bincount(inverse, counts)
    return aggregated


def _unique_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in ascending hash order, and the inverse indices."""
    sort_order = argsort_by_leading_bits(keys)
    keys = keys.take(sort_order)
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        sort_order = sort_order.take(exact_order)
        keys = keys.take(exact_order)
    is_first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    inverse = np.empty(len(keys), np.intp)
    inverse[sort_order] = np.cumsum(is_first) - 1
    return sort_order.take(np.flatnonzero(is_first)), inverse


def _filter_records(records: np.ndarray, mask: np.ndarray) -> np.ndarray:
    # Use take() because boolean indexing would copy the records field by field.
    return records.take(np.flatnonzero(mask))


def _concat_counts(records_by_order: list[np.ndarray]) -> np.ndarray:
    """Concatenate the counts of all records. Highest-order n-grams have one field and are zero-padded."""
    offsets = sizes_to_offsets([len(ngrams) for ngrams in records_by_order])
    counts = np.zeros((offsets[-1], len(COUNT_FIELDS)), np.float32)
    for rows, ngrams in zip(
        np.split(counts, offsets[1:-1]), records_by_order, strict=True
    ):
        rows[:, : ngrams["tallies"].shape[1]] = ngrams["tallies"]
    return counts


def _count_of_counts(ngrams: np.ndarray) -> Columns:
    bins = 6 * ngrams["model"].astype(np.int64) + np.minimum(ngrams["tallies"][:, 0], 5)
    bins, bin_sizes = np.unique(bins, return_counts=True)
    return bins // 6, np.full(len(bins), ngrams["words"].shape[1]), bins % 6, bin_sizes


def _record_keys(records: np.ndarray) -> np.ndarray:
    return _hash_ngrams(records["words"].T, records["model"])


def _hash_ngrams(columns: Sequence[np.ndarray], model_ids: np.ndarray) -> np.ndarray:
    hashes = np.full(len(model_ids), ODD_MULTIPLIER)
    # Hash in blocks to keep the working set in the CPU cache.
    for start in range(0, len(model_ids), _BLOCK_RECORDS):
        block = slice(start, start + _BLOCK_RECORDS)
        for words in columns:
            hashes[block] = _extend_hash(hashes[block], words[block])
        hashes[block] ^= model_ids[block]
    return hashes


def _extend_hash(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(hashes * ODD_MULTIPLIER + words)


def _ngram_dtype(n: int) -> np.dtype:
    return np.dtype(
        [
            ("words", "<u8", (n,)),
            ("model", "<u4"),
            ("tallies", "<i8", (len(COUNT_FIELDS),)),
        ]
    )


def _window_dtype(order: int) -> np.dtype:
    fields = [("words", "<u8", (order,)), ("model", "<u4"), ("side", "<u4")]
    return np.dtype([*fields, ("tallies", "<i8", (1,))])
