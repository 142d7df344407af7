"""Word n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark aggregates n-gram counts into sorted hash arrays, and the discounts are estimated from those
counts. Multiple models share the arrays, because each n-gram's hash includes its model id.

Small arrays are broadcast. Larger ones stay sharded on shared storage, and each chunk of texts
looks up only the counts it needs. Both strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import (
    binary_column,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    runs,
    segment_sums,
)
from tetralens.llm.hashes import SortedHashIndex
from tetralens.llm.ngram_counts import (
    COUNT_FIELDS,
    NgramShards,
    Tokens,
    pack_by_shard,
    count_ngrams,
    groups,
    argsort_by_leading_bits,
    unpack,
    unpack_counts,
)
from tetralens.llm.words import WordSpans
from tetralens.operators.frames import estimate_size_bytes, union_all
from tetralens.operators.python_tasks import Batches, Columns, map_batches
from tetralens.sources.scratch import materialize, materialize_result, release

# Unigrams back off to a uniform distribution over this many words, including unseen ones.
OPEN_VOCABULARY_SIZE = 10**7

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Maximum number of n-grams and contexts to broadcast (about 100 MB). Larger models stay sharded.
MAX_BROADCAST_ENTRIES = 2**22
SHARD_ENTRIES = 2**20

# Input size thresholds for sharded scoring: bytes per pass, and bytes per task within a pass.
MIN_PASS_BYTES = 32 * 2**20
_TASK_BYTES = 8 * 2**20
MAX_SCORING_PASSES = 14
# One scan reads the texts for this many passes and materializes them as compressed chunks.
_PASSES_PER_SCAN = 3
_MAX_READERS = 2**20

_HIGH_32_BITS_MASK = np.uint64(2**64 - 2**32)

# Counts are encoded as one byte each. This value means "read the next value from ``large``".
_OVERFLOW_MARKER = 255
_LOOKUP_RESULT_SCHEMA = (
    "shard int, chunk long, found binary, packed binary, large binary"
)

# Builds output columns from a batch, its words, and its log10 perplexities under two models.
ScoreReporter = Callable[[pa.RecordBatch, WordSpans, list[np.ndarray]], Columns]


class _NgramLevel:
    """N-grams of one length, permuted by ``order``, with adjacent duplicates removed."""

    def __init__(self, keys: np.ndarray, order: np.ndarray) -> None:
        keys = keys.take(order)
        self._order = order
        self._changes = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=self._changes[1:])
        run_starts = np.flatnonzero(self._changes)
        self.keys = keys.take(run_starts)
        self.ends = order.take(run_starts)

    @cached_property
    def numbers(self) -> np.ndarray:
        """Index into ``keys`` of the n-gram that ends at each token position."""
        ranks = self._changes.astype(np.intp)
        key_indices = np.empty(len(self._order), np.intp)
        ranks[:1] = 0
        key_indices[self._order] = np.cumsum(ranks, out=ranks)
        return key_indices

    def by_place(
        self, seen: np.ndarray, values: np.ndarray, default: int
    ) -> np.ndarray:
        """Return each position's n-gram value, or ``default`` if the n-gram is not in ``seen``."""
        key_values = np.full(len(self.keys), default, np.float32)
        key_values[seen] = values
        return key_values.take(self.numbers)


# The n-grams of one length, the indices of those seen in training, and their count statistics.
_LevelStats = tuple[_NgramLevel, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Kneser-Ney discounts. ``discounts[i, n]`` covers counts 0, 1, 2 and 3+ for ``models[i]``."""

    order: int
    models: np.ndarray
    discounts: np.ndarray

    @classmethod
    def of(
        cls, order: int, counts_of_counts: dict[tuple[int, int], np.ndarray]
    ) -> "Smoothing":
        """Estimate discounts from the number of n-grams with counts 1 to 4, per model and n."""
        models = np.unique([model for model, _ in counts_of_counts])
        discounts = np.tile([0, *FALLBACK_DISCOUNTS], (len(models) + 1, order + 1, 1))
        for (model, n), freqs in counts_of_counts.items():
            if freqs[1:5].all():
                base_discount = freqs[1] / (freqs[1] + 2 * freqs[2])
                estimates = [
                    k - (k + 1) * base_discount * (freqs[k + 1] / freqs[k])
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    discounts[np.searchsorted(models, model), n, 1:] = estimates
        return cls(order, models, discounts)

    def log_perplexities(
        self, tokens: Tokens, level_stats: Iterable[_LevelStats]
    ) -> np.ndarray:
        """Return each text's log10 perplexity, given n-gram statistics ordered from n = 0 up."""
        starts, sizes = runs(tokens.models)
        model_indices = np.repeat(
            np.searchsorted(self.models, tokens.models.take(starts)), sizes
        )
        probs = np.full(len(model_indices), 1 / OPEN_VOCABULARY_SIZE)
        next_probs, context_total = probs[1:], 1
        for n, (level, seen, stats) in enumerate(level_stats):
            row_offsets = 4 * model_indices.take(level.ends.take(seen))
            if n:
                counts = stats[:, 0]
                ngram_discounts = self.discounts[:, n].take(
                    row_offsets + np.minimum(counts, 3).astype(np.intp)
                )
                probs += level.by_place(seen, counts - ngram_discounts, 0)
                next_probs /= context_total
            if n < self.order:
                # An unseen context backs off entirely to the next lower order.
                discounts = self.discounts[:, n + 1]
                backoff_mass = sum(
                    stats[:, k + 1] * discounts.take(row_offsets + k) for k in (1, 2, 3)
                )
                next_probs *= level.by_place(seen, backoff_mass, 1)[:-1]
                context_total = level.by_place(seen, np.maximum(stats[:, 1], 1), 1)[:-1]
        log_probs = segment_sums(
            np.log10(probs.take(tokens.real)), tokens.offsets, float
        )
        return -log_probs / np.diff(tokens.offsets)


@dataclass(frozen=True)
class KneserNeyModels:
    """Models whose ``ngrams`` index, with one row of counts per n-gram, fits on one machine."""

    smoothing: Smoothing
    ngrams: SortedHashIndex

    def score(
        self, texts: DataFrame, pair_col: str, reporter: ScoreReporter, schema: str
    ) -> DataFrame:
        """Score each ``text`` under two models and return the columns built by ``reporter``.

        A value p in ``pair_col`` selects models 2p and 2p + 1.
        """
        broadcast_models = texts.sparkSession.sparkContext.broadcast(self)

        def score_batch(rows: pa.RecordBatch, chunk: list[bytes]) -> Columns:
            words = WordSpans(chunk)
            base_ids = 2 * rows[pair_col].to_numpy()
            scores = [
                broadcast_models.value.log_perplexities(words, base_ids + offset)
                for offset in (0, 1)
            ]
            return reporter(rows, words, scores)

        return map_texts(texts, score_batch, schema)

    def log_perplexities(self, words: WordSpans, model_ids: np.ndarray) -> np.ndarray:
        """Return each text's log10 perplexity under its model, including the end token."""
        tokens = Tokens(words, model_ids, self.smoothing.order)
        level_stats = []
        for level in _build_ngram_levels(tokens):
            seen, positions = self.ngrams.find(level.keys)
            level_stats.append((level, seen, self.ngrams.columns[0].take(positions, 0)))
        return self.smoothing.log_perplexities(tokens, level_stats)


@dataclass(frozen=True)
class ShardedModels:
    """Models whose ``ngrams`` are sharded on storage and need not fit on one machine."""

    smoothing: Smoothing
    ngrams: NgramShards

    @property
    def shards(self) -> int:
        """The total number of shards."""
        return self.ngrams.of_order(0).stop

    def score(
        self, texts: DataFrame, pair_col: str, reporter: ScoreReporter, schema: str
    ) -> DataFrame:
        """Score like ``KneserNeyModels.score``. ``texts`` must be deterministic across reads.

        Lookup requests and responses are several times larger than the texts, so each pass handles
        a subset of the rows and keeps only their results. Shards are read directly from storage
        and never shuffled.
        """
        spark = texts.sparkSession
        size_bytes = estimate_size_bytes(texts)
        n_passes = min(MAX_SCORING_PASSES, size_bytes // MIN_PASS_BYTES + 1)
        bucket = F.pmod(F.xxhash64(*texts.columns), F.lit(n_passes))
        # Each scan filters out much of every partition, so coalesce to keep the chunks full.
        n_readers = max(
            spark.sparkContext.defaultParallelism,
            size_bytes // (n_passes * _TASK_BYTES),
        )
        results = []
        for first_pass in range(0, n_passes, _PASSES_PER_SCAN):
            scan_passes = min(_PASSES_PER_SCAN, n_passes - first_pass)
            scan_texts = texts.where(
                bucket.between(first_pass, first_pass + scan_passes - 1)
            )
            chunks = _materialize_chunks(
                scan_texts.coalesce(min(n_readers, _MAX_READERS))
            )
            for pass_idx in range(scan_passes):
                job = partial(
                    self._score_share,
                    chunks,
                    pass_idx,
                    scan_passes,
                    pair_col,
                    reporter,
                    schema,
                )
                results.append(materialize_result(spark, job))
            release(chunks)
        return union_all(results)

    def _score_share(
        self,
        all_chunks: DataFrame,
        pass_idx: int,
        n_passes: int,
        pair_col: str,
        reporter: ScoreReporter,
        schema: str,
    ) -> DataFrame:
        """Score the chunks assigned to one pass.

        Each chunk requests an n-gram only once, for both models together, which avoids hot keys.
        """

        def deserialize_chunk(
            packed: pa.Scalar,
        ) -> tuple[pa.RecordBatch, WordSpans, Tokens]:
            rows = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
            words = WordSpans(rows["text"].to_pylist())
            return (
                rows,
                words,
                Tokens(words, 2 * rows[pair_col].to_numpy(), self.ngrams.order),
            )

        def build_requests(batches: Batches) -> Iterator[Columns]:
            for chunk_id, (row,) in groups(batches, "chunk"):
                levels, key_shards, order = self._questions(
                    deserialize_chunk(row["packed"][0])[2]
                )
                keys = np.concatenate([level.keys for level in levels])
                shard_ids, packed_keys = pack_by_shard(key_shards, keys, order)
                yield shard_ids, np.full(len(shard_ids), chunk_id), packed_keys

        def score_chunks(batches: Batches) -> Iterator[Columns]:
            for _, chunk_batches in groups(batches, "chunk"):
                chunk_table = pa.Table.from_batches(chunk_batches)
                rows, words, tokens = deserialize_chunk(chunk_table["packed"][0])
                yield reporter(rows, words, self._scores(tokens, chunk_table.slice(1)))

        chunks = all_chunks.where(F.col("chunk") % n_passes == pass_idx)
        parallelism = all_chunks.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            parallelism, estimate_size_bytes(all_chunks) // (n_passes * _TASK_BYTES)
        )
        # When tasks outnumber shards, salt by chunk so that several tasks serve each shard.
        salt = F.pmod(
            F.xxhash64("chunk"), F.lit(math.ceil(n_tasks / self.ngrams.width))
        )
        partition_id = F.pmod(
            salt * self.ngrams.width + F.col("shard"), F.lit(n_tasks)
        ).cast("int")
        requests = map_batches(
            chunks, build_requests, "shard int, chunk long, packed binary"
        )
        requests = requests.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            "shard"
        )
        responses = map_batches(requests, self._answer, _LOOKUP_RESULT_SCHEMA)
        combined = responses.unionByName(chunks, True).repartition(n_tasks, "chunk")
        sorted_df = combined.sortWithinPartitions("chunk", F.asc_nulls_first("shard"))
        return map_batches(sorted_df, score_chunks, schema)

    def _questions(
        self, tokens: Tokens
    ) -> tuple[list[_NgramLevel], np.ndarray, np.ndarray]:
        """Return the n-gram levels, the shard id of every key, and the order of the requests."""
        levels = _build_ngram_levels(tokens)
        suffix_order = self.ngrams.order - 1
        level_shards = [
            self.ngrams.locate(n, level.keys) for n, level in enumerate(levels[:-1])
        ]
        # Highest-order n-grams are co-located with their suffixes.
        level_shards.append(
            self.ngrams.locate(
                suffix_order, tokens.keys[suffix_order].take(levels[-1].ends)
            )
        )
        shard_ids = np.concatenate(level_shards)
        # Each level is already sorted by shard, so this sort only merges them.
        return levels, shard_ids, np.argsort(shard_ids, kind="stable")

    def _scores(self, tokens: Tokens, responses: pa.Table) -> list[np.ndarray]:
        """Score a chunk under both models. ``responses`` must be sorted by shard."""
        levels, _, order = self._questions(tokens)
        byte_counts = unpack(responses["packed"], np.uint8)
        stats = byte_counts.astype(np.float32).reshape(-1, len(COUNT_FIELDS))
        stats.put(
            np.flatnonzero(byte_counts == _OVERFLOW_MARKER),
            unpack(responses["large"], np.float32),
        )
        found = np.flatnonzero(unpack(responses["found"], bool))
        stats_rows = np.full(2 * len(order), -1, np.int32)
        stats_rows[(found & 1) * len(order) + order.take(found >> 1)] = np.arange(
            len(found), dtype="i4"
        )
        level_bounds = sizes_to_offsets([len(level.keys) for level in levels])[1:-1]
        scores = []
        for model_bit, model_rows in enumerate(stats_rows.reshape(2, -1)):
            tokens.models |= np.uint32(model_bit)
            level_stats = []
            for level, level_rows in zip(
                levels, np.split(model_rows, level_bounds), strict=True
            ):
                seen = np.flatnonzero(level_rows >= 0)
                level_stats.append((level, seen, stats.take(level_rows.take(seen), 0)))
            scores.append(self.smoothing.log_perplexities(tokens, level_stats))
        return scores

    def _answer(self, batches: Batches) -> Iterator[Columns]:
        """Look up each key for both models of its pair, yielding hit flags and matched counts."""
        for shard, requests in groups(batches, "shard"):
            keys, stats_indices, distinct_stats = self.ngrams.read(shard)
            for batch in requests:
                found, positions = _lookup_key_pairs(
                    keys, unpack(batch["packed"], np.int64)
                )
                stats = distinct_stats.take(stats_indices.take(positions), 0).ravel()
                found_offsets = sizes_to_offsets(
                    2 * pc.binary_length(batch["packed"]).to_numpy() // 8
                )
                stats_offsets = sizes_to_offsets(
                    len(COUNT_FIELDS) * segment_sums(found, found_offsets)
                )
                overflow = np.flatnonzero(stats >= _OVERFLOW_MARKER)
                yield (
                    batch["shard"],
                    batch["chunk"],
                    binary_column(found_offsets, found),
                    binary_column(
                        stats_offsets,
                        np.minimum(stats, _OVERFLOW_MARKER).astype(np.uint8),
                    ),
                    binary_column(
                        np.searchsorted(overflow, stats_offsets), stats[overflow]
                    ),
                )


def fit_kneser_ney(texts: DataFrame, order: int) -> KneserNeyModels | ShardedModels:
    """Fit one model per id in the ``model`` column, training on the binary ``text`` column.

    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    shards, counts_of_counts = count_ngrams(texts, order, SHARD_ENTRIES)
    smoothing = Smoothing.of(order, counts_of_counts)
    # N-grams below the highest order also serve as contexts, so they count twice.
    n_entries = sum(
        freqs.sum() * (1 + (n < order)) for (_, n), freqs in counts_of_counts.items()
    )
    if n_entries > MAX_BROADCAST_ENTRIES:
        return ShardedModels(smoothing, shards)
    ngram_table = texts.sparkSession.read.parquet(shards.folder).toArrow()
    ngrams = SortedHashIndex(
        ngram_table["key"].to_numpy(), unpack_counts(ngram_table["tallies"])
    )
    return KneserNeyModels(smoothing, ngrams)


def _build_ngram_levels(tokens: Tokens) -> list[_NgramLevel]:
    """Build one level per n-gram length, sorted by shard. Rare duplicates may remain."""
    *lower_order_keys, suffix_keys, top_order_keys = tokens.keys
    starts, sizes = runs(tokens.models)
    by_model = np.argsort(tokens.models.take(starts))
    levels = [
        _NgramLevel(
            keys,
            (
                argsort_by_leading_bits(keys)
                if n
                else concat_ranges(starts[by_model], sizes[by_model])
            ),
        )
        for n, keys in enumerate(lower_order_keys)
    ]
    # The top two levels share one sort: by the suffix's high 32 bits, then by the full n-gram.
    order = argsort_by_leading_bits(
        suffix_keys & _HIGH_32_BITS_MASK | top_order_keys >> np.uint64(32)
    )
    return [
        *levels,
        _NgramLevel(suffix_keys, order),
        _NgramLevel(top_order_keys, order),
    ]


def _lookup_key_pairs(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each ``query`` and then ``query ^ 1``, returning hit flags and hit positions."""
    if not len(keys):
        return np.zeros(2 * len(queries), bool), np.zeros(0, np.intp)
    # Sort the queries for CPU cache locality. The two keys of a pair are adjacent in ``keys``.
    order = np.argsort(queries)
    sorted_queries = queries.take(order)
    cursors = np.searchsorted(keys[:-1], sorted_queries & ~1)
    positions = np.full(2 * len(queries), -1, np.int32)
    for _ in range(2):
        diff_bits = keys.take(cursors) ^ sorted_queries
        hits = np.flatnonzero(diff_bits.view(np.uint64) < 2)
        order = order.take(hits)
        sorted_queries = sorted_queries.take(hits)
        cursors = cursors.take(hits)
        positions[2 * order + diff_bits.take(hits)] = cursors
        cursors = np.minimum(cursors + 1, len(keys) - 1)
    found = positions >= 0
    return found, positions.take(np.flatnonzero(found))


def _materialize_chunks(texts: DataFrame) -> DataFrame:
    chunks = map_texts(texts, lambda rows, _: [[_serialize(rows)]], "packed binary")
    return materialize(
        chunks.selectExpr("monotonically_increasing_id() AS chunk", "packed")
    )


def _serialize(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()
