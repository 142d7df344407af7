"""Detect benchmark items in documents, including reordered or partially edited copies.

Documents are matched to candidate items on short word n-grams (seeds). If the shared seeds could
cover enough of an item, greedy string tiling measures the actual coverage. Matching ignores ASCII
case and punctuation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import (
    coverage_mask,
    map_texts,
    concat_ranges,
    runs,
    as_utf8_bytes,
)
from tetralens.llm.documents import DOC_KEY_SCHEMA, doc_id, doc_key, exclude_docs
from tetralens.llm.hashes import SortedHashIndex, mix64
from tetralens.llm.tiling import Tile, greedy_string_tiling
from tetralens.llm.words import NOT_PUNCTUATION, WordSpans
from tetralens.operators.frames import union_all
from tetralens.operators.ordering import with_running_sums
from tetralens.operators.python_tasks import Columns
from tetralens.sources.scratch import materialize

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.5

# Benchmark text indexed per pass over the corpus. The resulting broadcast is about 50 MB.
BLOCK_BYTES = 6 * 2**20

_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, item_words bigint, covered_words bigint, coverage double, "
    f"tiles array<struct<item_word: bigint, doc_word: bigint, words: bigint>>, {DOC_KEY_SCHEMA}"
)


class SeedIndex:
    """Inverted index from seeds to their start positions in one block of benchmark items."""

    def __init__(
        self, item_ids: list[int], texts: list[bytes], seed_words: int
    ) -> None:
        words = WordSpans(texts, NOT_PUNCTUATION, lower=True)
        starts, _ = words.windows(seed_words)
        seeds = words.rolling.windows(seed_words)[starts]
        order = np.argsort(seeds)
        run_starts, run_lengths = (
            values.astype(np.int32) for values in runs(seeds[order])
        )
        self.item_ids = item_ids
        self.item_words = words.counts
        self._width = seed_words
        self._tokens = words.hashes
        self._offsets = words.offsets
        self._seeds = SortedHashIndex(seeds[order][run_starts], run_starts, run_lengths)
        self._places = starts[order].astype(np.int32)

    def matches(
        self, words: WordSpans, min_coverage: float
    ) -> Iterator[tuple[int, int, list[Tile]]]:
        """Yield ``(text index, item index, tiles)`` for each pair that meets ``min_coverage``."""
        starts, _ = words.windows(self._width)
        found, seeds = self._seeds.find(words.rolling.windows(self._width)[starts])
        starts = starts[found]
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        for run_start, run_length in zip(*runs(text_indices), strict=True):
            text_idx = text_indices[run_start]
            text_slice = slice(run_start, run_start + run_length)
            tokens = words.hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            for item, item_seeds in self._candidates(
                np.unique(seeds[text_slice]), min_coverage
            ):
                seed_starts = (
                    starts[text_slice][np.isin(seeds[text_slice], item_seeds)]
                    - words.offsets[text_idx]
                )
                tiles = self._tile(item, tokens, seed_starts)
                if (
                    sum(tile.length for tile in tiles)
                    >= min_coverage * self.item_words[item]
                ):
                    yield text_idx, item, tiles

    def _candidates(
        self, seeds: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item whose seed coverage meets ``min_coverage``, with its matching seeds.

        Seed coverage is an upper bound on tile coverage, so other items can be skipped.
        """
        run_starts, run_lengths = (column[seeds] for column in self._seeds.columns)
        positions = self._places[concat_ranges(run_starts, run_lengths)]
        order = np.argsort(positions)
        positions, seeds = positions[order], np.repeat(seeds, run_lengths)[order]
        items = np.searchsorted(self._offsets, positions, "right") - 1
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self._width), self._width
        )
        run_starts, run_lengths = runs(items)
        is_candidate = (
            np.add.reduceat(newly_covered, run_starts)
            >= min_coverage * self.item_words[items[run_starts]]
        )
        for start, length in zip(
            run_starts[is_candidate], run_lengths[is_candidate], strict=True
        ):
            yield items[start], seeds[start : start + length]

    def _tile(
        self, item: int, tokens: np.ndarray, seed_starts: np.ndarray
    ) -> list[Tile]:
        """Tile only the words in shared seeds, replacing each gap with a non-matching sentinel."""
        in_seed = coverage_mask(seed_starts, seed_starts + self._width, len(tokens))
        positions = np.flatnonzero(in_seed | np.roll(in_seed, 1))
        text = np.where(
            in_seed[positions], tokens[positions], mix64(positions.astype(np.uint64))
        )
        pattern = self._tokens[self._offsets[item] : self._offsets[item + 1]]
        tiles = greedy_string_tiling(pattern, text, self._width)
        return [
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_words: int = MIN_TILE_WORDS,
) -> DataFrame:
    """Return one row per pair of document row and benchmark row that meets ``min_coverage``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The output columns are ``doc_id,
    item_id, item_words, covered_words, coverage``, the ``tiles`` with their start positions in the
    item and the document, and the document key ``doc``. Null or empty texts never match, nor do
    items shorter than ``min_tile_words``. Null and duplicate ids are preserved, other columns are
    ignored, and the result is empty if either input is empty.

    The corpus is scanned once per benchmark block and is never shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), as_utf8_bytes())
    return union_all(
        [
            _search_benchmark_block(docs, block, min_coverage, min_tile_words)
            for block in _blocks(items)
        ]
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_words: int = MIN_TILE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_docs(
        docs, find_contamination(docs, benchmark, min_coverage, min_tile_words)
    )


def _blocks(items: DataFrame) -> list[DataFrame]:
    """Split the benchmark into blocks of ``BLOCK_BYTES``. A block's last item may overflow it."""
    sized_items = items.withColumn("size", F.length("text") + 8)
    (total_bytes,) = sized_items.agg(F.zeroifnull(F.sum("size"))).first()
    if total_bytes <= BLOCK_BYTES:
        return [items]
    bucketed = with_running_sums(sized_items, ["item_id", F.xxhash64("text")], ["size"])
    bucketed = materialize(
        bucketed.selectExpr("*", f"(running_size - size) DIV {BLOCK_BYTES} block")
    )
    block_ids = sorted(
        row.block for row in bucketed.select("block").distinct().collect()
    )
    return [
        bucketed.where(F.col("block") == block_id).select(items.columns)
        for block_id in block_ids
    ]


def _search_benchmark_block(
    docs: DataFrame, block: DataFrame, min_coverage: float, seed_words: int
) -> DataFrame:
    item_ids, item_texts = (column.to_pylist() for column in block.toArrow().columns)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        SeedIndex(item_ids, item_texts, seed_words)
    )

    def search_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        index = broadcast_index.value
        hits = list(
            index.matches(WordSpans(texts, NOT_PUNCTUATION, lower=True), min_coverage)
        )
        matched_docs = batch.take(
            pa.array([text_idx for text_idx, _, _ in hits], pa.int64())
        )
        item_words = index.item_words[[item for _, item, _ in hits]]
        covered_words = [sum(tile.length for tile in tiles) for _, _, tiles in hits]
        return [
            matched_docs["doc_id"],
            [index.item_ids[item] for _, item, _ in hits],
            item_words,
            covered_words,
            covered_words / item_words,
            [sorted(tiles) for _, _, tiles in hits],
            matched_docs["doc"],
        ]

    texts = docs.select(doc_id(), doc_key(), as_utf8_bytes())
    matches = materialize(map_texts(texts, search_batch, _MATCH_SCHEMA))
    broadcast_index.unpersist()
    return matches
