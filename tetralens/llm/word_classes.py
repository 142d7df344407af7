"""Assign words to classes using distributed exchange clustering.

The classes maximise the likelihood of a class bigram model (Brown et al., 1992; Martin, Liermann
and Ney, 1998). As in Uszkoreit and Brants (2008), per-word neighbour counts stay on the executors,
and all moves in an iteration are evaluated against the same class bigram counts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tetralens.llm.batches import binary_column, collect_arrays, runs, slice_batches
from tetralens.llm.tallies import partial_counts
from tetralens.operators.python_tasks import Batches, Columns, map_batches
from tetralens.sources.scratch import materialize

_SIDES = ("successors", "predecessors")
_PARTIAL_COUNT_DTYPE = np.dtype([("unit", "<u4"), ("count", "<u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("unit", "<u4"), ("count", "<f4")])
_UNIT_BATCH_SIZE = 64
_MIN_GAIN = 1e-6
_SLICE_BYTES = 4 * 2**20

BigramExtractor = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]


def build_neighbour_table(
    texts_df: DataFrame, extract_bigrams: BigramExtractor, vocab_size: int
) -> DataFrame:
    """Count bigrams and return one row per ``unit`` with packed successor and predecessor counts.

    ``extract_bigrams`` maps batches of ``texts_df`` to arrays of left and right unit IDs, all less
    than ``vocab_size``. Each task pre-aggregates to one row per unit, so even the most frequent
    word does not become a hot key.
    """

    def count_bigrams(batches: Batches) -> Iterator[Columns]:
        keys = ((left << 32) | right for left, right in extract_bigrams(batches))
        for pairs, counts in partial_counts(keys):
            yield _pack_by_unit(
                pairs >> 32, pairs & 0xFFFFFFFF, counts, _PARTIAL_COUNT_DTYPE
            )

    def transpose(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "packed", _SLICE_BYTES):
            row_indices, entries = _unpack_neighbours(batch["packed"])
            order = np.argsort(entries["unit"], kind="stable")
            left_ids = batch["unit"].to_numpy()[row_indices[order]]
            yield _pack_by_unit(
                entries["unit"][order],
                left_ids,
                entries["count"][order],
                _TOTAL_COUNT_DTYPE,
            )

    schema = "unit int, packed binary"
    successors_df = materialize(
        _merge_partial_counts(
            map_batches(texts_df, count_bigrams, schema),
            _PARTIAL_COUNT_DTYPE,
            vocab_size,
        )
    )
    predecessors_df = _merge_partial_counts(
        map_batches(successors_df, transpose, schema), _TOTAL_COUNT_DTYPE, vocab_size
    )
    side_dfs = [
        df.toDF("unit", name)
        for df, name in zip((successors_df, predecessors_df), _SIDES)
    ]
    return side_dfs[0].join(side_dfs[1], "unit", "full")


def exchange_clustering(
    neighbours_df: DataFrame, vocab_size: int, num_classes: int, max_iterations: int = 6
) -> np.ndarray:
    """Return the class of each unit. Unit IDs should be ordered by descending frequency.

    Moves that improve the likelihood individually can lower it when applied together, so a class
    stops accepting units in an iteration once its token count has doubled. If the likelihood still
    does not improve, the iteration is rolled back and the next one retries only the top half of its
    moves. A single move always succeeds.
    """
    assignments = np.arange(vocab_size) % num_classes
    max_moves = vocab_size
    moves = None
    class_bigrams = _count_class_bigrams(neighbours_df, assignments, num_classes)
    for _ in range(max_iterations):
        moves = (
            _find_best_moves(neighbours_df, assignments, class_bigrams)
            if moves is None
            else moves
        )
        unit_ids, target_classes = moves[:, :max_moves]
        if not len(unit_ids):
            break
        proposed = assignments.copy()
        proposed[unit_ids] = target_classes
        proposed_bigrams = _count_class_bigrams(neighbours_df, proposed, num_classes)
        if log_likelihood(proposed_bigrams) > log_likelihood(class_bigrams):
            assignments = proposed
            class_bigrams = proposed_bigrams
            max_moves = 2 * len(unit_ids)
            moves = None
        else:
            max_moves = len(unit_ids) // 2
    return assignments


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of the corpus log-likelihood that depends on the class assignments."""
    marginal_terms = (
        _x_log_x(class_bigrams.sum(axis=0)).sum()
        + _x_log_x(class_bigrams.sum(axis=1)).sum()
    )
    return _x_log_x(class_bigrams).sum() - marginal_terms


def compute_move_gains(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    successor_counts: np.ndarray,
    predecessor_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute each unit's log-likelihood contribution in every class, holding other units fixed.

    ``current_classes`` holds each unit's current class. ``successor_counts`` and
    ``predecessor_counts`` count its neighbours by class, excluding the unit itself. ``self_loops``
    counts how often it follows itself.
    """
    row_indices = np.arange(len(current_classes))
    diagonal = np.arange(len(class_bigrams))
    base_counts = np.repeat(class_bigrams[None], len(current_classes), axis=0)
    base_counts[row_indices, current_classes, :] -= successor_counts
    base_counts[row_indices, :, current_classes] -= predecessor_counts
    base_counts[row_indices, current_classes, current_classes] -= self_loops
    base_terms = _x_log_x(base_counts)
    cell_gains = _x_log_x(base_counts + successor_counts[:, None, :]) - base_terms
    cell_gains += (
        _x_log_x(base_counts + predecessor_counts[:, :, None]) - base_terms
    ).transpose(0, 2, 1)
    diagonal_counts = base_counts[:, diagonal, diagonal]
    self_loops = self_loops[:, None]
    cell_gains[:, diagonal, diagonal] = _x_log_x(
        diagonal_counts + successor_counts + predecessor_counts + self_loops
    ) - _x_log_x(diagonal_counts)
    gains = cell_gains.sum(axis=2)
    # The neighbours' marginal counts do not depend on the unit's target class.
    for marginal, added_counts in (
        (base_counts.sum(axis=2) + predecessor_counts, successor_counts),
        (base_counts.sum(axis=1) + successor_counts, predecessor_counts),
    ):
        gains -= _x_log_x(
            marginal + added_counts.sum(axis=1, keepdims=True) + self_loops
        ) - _x_log_x(marginal)
    return gains


def _count_class_bigrams(
    neighbours_df: DataFrame, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        class_bigrams = np.zeros((num_classes, num_classes))
        for batch in slice_batches(batches, "successors", _SLICE_BYTES):
            successor_counts, self_loops = _count_neighbours_by_class(
                batch, "successors", assignments, num_classes
            )
            current_classes = assignments[batch["unit"].to_numpy()]
            np.add.at(class_bigrams, current_classes, successor_counts)
            np.add.at(class_bigrams, (current_classes, current_classes), self_loops)
        yield np.flatnonzero(class_bigrams), class_bigrams[class_bigrams > 0].astype(
            np.int64
        )

    partial_df = map_batches(
        neighbours_df.select("unit", "successors"),
        aggregate_partition,
        "cell int, count long",
    )
    cell_indices, counts = collect_arrays(partial_df.groupBy("cell").sum("count"))
    return (
        np.bincount(cell_indices, counts, num_classes**2)
        .reshape(num_classes, num_classes)
        .astype(float)
    )


def _find_best_moves(
    neighbours_df: DataFrame, assignments: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Return the units that gain from moving and their best classes, sorted by descending gain."""

    def score_moves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _UNIT_BATCH_SIZE):
                chunk = batch.slice(offset, _UNIT_BATCH_SIZE)
                current_classes = assignments[chunk["unit"].to_numpy()]
                successor_counts, self_loops = _count_neighbours_by_class(
                    chunk, "successors", assignments, len(class_bigrams)
                )
                predecessor_counts, _ = _count_neighbours_by_class(
                    chunk, "predecessors", assignments, len(class_bigrams)
                )
                gains = compute_move_gains(
                    class_bigrams,
                    current_classes,
                    successor_counts,
                    predecessor_counts,
                    self_loops,
                )
                best_gain = (
                    gains.max(axis=1)
                    - gains[np.arange(len(current_classes)), current_classes]
                )
                yield chunk["unit"], gains.argmax(
                    axis=1
                ), best_gain, successor_counts.sum(axis=1) + self_loops

    moves_df = map_batches(
        neighbours_df, score_moves, "unit int, target int, gain double, tokens double"
    )
    candidates = moves_df.where(f"gain > {_MIN_GAIN}").toArrow().to_pandas()
    candidates = candidates.sort_values(["gain", "unit"], ascending=[False, True])
    preceding_tokens = candidates.groupby("target").tokens.cumsum() - candidates.tokens
    accepted = candidates[
        preceding_tokens <= class_bigrams.sum(axis=0)[candidates.target]
    ]
    return accepted[["unit", "target"]].to_numpy().T


def _count_neighbours_by_class(
    batch: pa.RecordBatch, side: str, assignments: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each unit's neighbours on one side by class, returning self-loops separately."""
    row_indices, entries = _unpack_neighbours(batch[side])
    is_self_loop = entries["unit"] == batch["unit"].to_numpy()[row_indices]
    cell_indices = row_indices * (num_classes + 1) + np.where(
        is_self_loop, num_classes, assignments.take(entries["unit"])
    )
    counts = np.bincount(
        cell_indices, entries["count"], len(batch) * (num_classes + 1)
    ).reshape(len(batch), -1)
    return counts[:, :num_classes], counts[:, num_classes]


def _merge_partial_counts(
    partial_df: DataFrame, entry_dtype: np.dtype, vocab_size: int
) -> DataFrame:
    def merge_partition(batches: Batches) -> Iterator[Columns]:
        current_unit, totals, seen_ids = None, np.zeros(vocab_size), []

        def flush_unit() -> tuple[int, bytes]:
            neighbour_ids = np.sort(np.concatenate(seen_ids))
            entries = np.empty(len(neighbour_ids), _TOTAL_COUNT_DTYPE)
            entries["unit"], entries["count"] = neighbour_ids, totals[neighbour_ids]
            totals[neighbour_ids] = 0
            seen_ids.clear()
            return current_unit, entries.tobytes()

        for batch in batches:
            merged_rows = []
            for next_unit, packed in zip(
                batch["unit"].to_pylist(), batch["packed"], strict=True
            ):
                if current_unit not in (None, next_unit):
                    merged_rows.append(flush_unit())
                current_unit, entries = next_unit, np.frombuffer(
                    packed.as_buffer(), entry_dtype
                )
                neighbour_ids = entries["unit"].astype(np.intp)
                previous_totals = totals[neighbour_ids]
                seen_ids.append(neighbour_ids[previous_totals == 0])
                totals[neighbour_ids] = previous_totals + entries["count"]
            if merged_rows:
                yield list(zip(*merged_rows, strict=True))
        if current_unit is not None:
            yield list(zip(flush_unit()))

    sorted_df = partial_df.repartition("unit").sortWithinPartitions("unit")
    return map_batches(sorted_df, merge_partition, "unit int, packed binary")


def _pack_by_unit(
    unit_ids: np.ndarray,
    neighbour_ids: np.ndarray,
    counts: np.ndarray,
    entry_dtype: np.dtype,
) -> Columns:
    starts, _ = runs(unit_ids)
    entries = np.rec.fromarrays([neighbour_ids, counts], dtype=entry_dtype)
    offsets = np.append(starts, len(unit_ids)) * entry_dtype.itemsize
    return unit_ids[starts], binary_column(offsets, entries.view(np.uint8))


def _unpack_neighbours(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = [value or b"" for value in column.to_pylist()]
    sizes = [len(value) // _TOTAL_COUNT_DTYPE.itemsize for value in packed]
    return np.repeat(np.arange(len(packed)), sizes), np.frombuffer(
        b"".join(packed), _TOTAL_COUNT_DTYPE
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
