"""Histogram-based bin packing of piece lengths into sequences (Krell et al., 2021).

Lengths are integers from 1 to the capacity, and ``histogram[n]`` is the number of pieces of length
``n``. Runtime depends on the capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]

# Pieces up to this fraction of the capacity fit almost any gap, so downweight their residuals.
SHORT_SHARE, SHORT_WEIGHT = 1 / 64, 0.09


def plan_sequences(histogram: np.ndarray, max_depth: int = 3) -> Counter[Pattern]:
    """Return the number of sequences to build per length pattern, using every piece exactly once.

    Counts for all patterns of up to ``max_depth`` lengths that fill a sequence are fitted to the
    histogram by non-negative least squares, then rounded. Remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    available_lengths = np.flatnonzero(histogram).tolist()
    patterns = list(
        enumerate_exact_patterns(capacity, max_depth, available_lengths[::-1])
    )
    packing_matrix = np.zeros((capacity + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(packing_matrix[:, column], list(pattern), 1)
    weights = np.where(
        np.arange(capacity + 1) <= SHORT_SHARE * capacity, SHORT_WEIGHT, 1.0
    )
    fitted_counts = non_negative_least_squares(
        packing_matrix * weights[:, None], histogram * weights
    )
    plan = Counter()
    remaining = histogram.astype(np.int64)
    for column in np.argsort(-fitted_counts, kind="stable")[
        : np.count_nonzero(fitted_counts)
    ]:
        lengths, required = np.unique(patterns[column], return_counts=True)
        plan[patterns[column]] = num_sequences = min(
            round(fitted_counts[column]), min(remaining[lengths] // required)
        )
        remaining[lengths] -= num_sequences * required
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_patterns(
    capacity: int, max_depth: int, lengths: list[int]
) -> Iterator[Pattern]:
    """Yield every pattern of up to ``max_depth`` lengths that sums to exactly ``capacity``.

    ``lengths`` must be sorted in descending order.
    """
    if capacity in lengths:
        yield (capacity,)
    for index, length in enumerate(lengths):
        if length < capacity <= length * max_depth:
            for suffix in enumerate_exact_patterns(
                capacity - length, max_depth - 1, lengths[index:]
            ):
                yield (length, *suffix)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0 (Lawson and Hanson, 1974)."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    for _ in range(3 * len(solution)):
        neg_gradient = np.where(
            passive_set,
            0,
            (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix,
        )
        if neg_gradient.max() <= tolerance:
            break
        passive_set[neg_gradient.argmax()] = True
        while passive_set.any():
            submatrix = matrix[:, passive_set]
            current = solution[passive_set]
            candidate = np.linalg.solve(submatrix.T @ submatrix, submatrix.T @ target)
            infeasible = candidate <= 0
            if not infeasible.any():
                solution[passive_set] = candidate
                break
            # Step toward the candidate until a coefficient hits zero, then clamp that coefficient.
            step_sizes = np.where(
                infeasible, current / np.maximum(current - candidate, tolerance), np.inf
            )
            updated = np.maximum(current + step_sizes.min() * (candidate - current), 0)
            updated[step_sizes.argmin()] = 0
            solution[passive_set] = updated
            passive_set = solution > 0
    return solution


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces in bulk, longest first, into the fullest sequences that still have space."""
    capacity = len(histogram) - 1
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    bins_by_space[capacity].append(((), int(histogram.sum())))
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            pattern, num_sequences = bins_by_space[free_space].pop()
            pieces_per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // pieces_per_sequence)
            bins_by_space[free_space - pieces_per_sequence * length].append(
                (pattern + (length,) * pieces_per_sequence, num_used)
            )
            if num_used < num_sequences:
                bins_by_space[free_space].append((pattern, num_sequences - num_used))
            remaining -= num_used * pieces_per_sequence
    plan = Counter()
    for pattern, num_sequences in (
        entry for entries in bins_by_space[:capacity] for entry in entries
    ):
        plan[pattern] += num_sequences
    return plan
