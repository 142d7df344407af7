"""Vectorized 64-bit hashing of byte spans and word windows, and an index for hash lookups."""

import numpy as np
from xxhash import xxh64_intdigest

from tetralens.llm.batches import sizes_to_offsets

# ``hash_spans`` reads eight bytes at a time, so buffers need this much trailing padding.
PADDING_BYTES = 8

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MULTIPLIER_INVERSE = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_spans(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span in ``buffer``."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    sizes = ends - starts
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix64(first_block ^ (sizes.astype(np.uint64) * ODD_MULTIPLIER))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = sizes[pending] - offset
        block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxh64_intdigest(buffer[starts[span] : ends[span]])
    return hashes


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of hashes, with constant-time range queries."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), ODD_MULTIPLIER))
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._prefixes[1:])
        self._unshift = np.cumprod(np.full(len(values) + 1, _MULTIPLIER_INVERSE))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width``, indexed by start position."""
        sums = self._prefixes[width:] - self._prefixes[:-width]
        return sums * self._unshift[: len(sums)]


class SortedHashIndex:
    """A sorted array of distinct hashes with parallel arrays of values.

    Hashes are uniformly distributed, so a small directory keyed on their leading bits starts each
    lookup within a few positions of its target.
    """

    def __init__(self, hashes: np.ndarray, *columns: np.ndarray) -> None:
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        self.columns = [column[order] for column in columns]
        # Append the maximum uint64 as a sentinel so that every scan terminates.
        self._hashes = np.append(hashes.view(np.uint64)[order], ~np.uint64(0))
        prefix_bits = max(1, len(order).bit_length())
        self._shift = np.uint64(64 - prefix_bits)
        buckets = (self.hashes >> self._shift).view(np.int64)
        self._directory = sizes_to_offsets(
            np.bincount(buckets, minlength=2**prefix_bits)
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    @property
    def hashes(self) -> np.ndarray:
        """The hashes in ascending order."""
        return self._hashes[:-1]

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching queries and their positions in the sorted arrays."""
        positions = self._directory.take(
            (queries >> self._shift).view(np.int64)
        ).astype(np.intp)
        candidates = self._hashes.take(positions)
        pending = np.flatnonzero(candidates < queries)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            candidates[pending] = next_hashes = self._hashes.take(next_positions)
            pending = pending[next_hashes < queries[pending]]
        found = np.flatnonzero((candidates == queries) & (positions < len(self)))
        return found, positions[found]
