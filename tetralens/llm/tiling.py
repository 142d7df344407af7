"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from tetralens.llm.batches import sizes_to_offsets
from tetralens.llm.hashes import RollingHash


class Tile(NamedTuple):
    """A span of the pattern matched to an identical span of the text."""

    pattern_start: int
    text_start: int
    length: int


class _TilingSequence:
    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every window that contains no marked tokens."""
        prefix_sums = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts, self._rolling.between(starts, starts + length)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Greedily match identical spans of two hash sequences, longest first.

    Tiles never overlap but may appear in any order, so reordered passages still match. Ties on
    length are broken by the earliest position in the pattern, then in the text.
    """
    sequences = (_TilingSequence(pattern), _TilingSequence(text))
    tiles = []
    length = min(len(pattern), len(text))
    while length := _longest_match_length(*sequences, min_length, length):
        tiles += _mark_matches(*sequences, length)
        length -= 1
    return tiles


def _longest_match_length(
    pattern: _TilingSequence, text: _TilingSequence, low: int, high: int
) -> int:
    """Binary search for the longest match, trying ``high`` first since exact copies are common."""
    best, length = 0, high
    while low <= high:
        pattern_hashes = set(pattern.free_windows(length)[1].tolist())
        if pattern_hashes and not pattern_hashes.isdisjoint(
            text.free_windows(length)[1].tolist()
        ):
            best, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return best


def _mark_matches(
    pattern: _TilingSequence, text: _TilingSequence, length: int
) -> list[Tile]:
    starts_by_hash: dict[int, list[int]] = {}
    for start, key in zip(
        *(values[::-1].tolist() for values in text.free_windows(length))
    ):
        starts_by_hash.setdefault(key, []).append(start)
    tiles = []
    for start, key in zip(
        *(values.tolist() for values in pattern.free_windows(length))
    ):
        pattern_span = slice(start, start + length)
        while starts_by_hash.get(key) and not pattern.marked[pattern_span].any():
            text_span = slice(
                text_start := starts_by_hash[key].pop(), text_start + length
            )
            if (
                not text.marked[text_span].any()
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
