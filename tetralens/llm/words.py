"""Vectorized word tokenization for batches of texts."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tetralens.llm.batches import list_column, sizes_to_offsets, concat_ranges
from tetralens.llm.hashes import PADDING_BYTES, RollingHash, hash_spans

# Lookup tables that flag which byte values are part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
NOT_PUNCTUATION = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))


class WordSpans:
    """Byte spans of the words in a batch of texts, indexed consecutively across the batch.

    Word ``w`` is ``buffer[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains the words from ``offsets[t]`` up to, but not including, ``offsets[t + 1]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_byte_table: bytes = NOT_SPACE,
        lower: bool = False,
    ) -> None:
        buffer = b"\n".join([b"", *texts, b"\n" * PADDING_BYTES])
        self.buffer = buffer.lower() if lower else buffer
        self.inside = np.frombuffer(self.buffer.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.buffer, self.starts, self.ends)

    @cached_property
    def rolling(self) -> RollingHash:
        """A rolling hash over the words, for hashing n-grams."""
        return RollingHash(self.hashes)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window, and per-text offsets into them.

        Windows never cross text boundaries.
        """
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), sizes_to_offsets(
            window_counts
        )

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by a space, and their start offsets plus the end offset."""
        data = np.frombuffer(self.buffer, np.uint8).copy()
        data[self.ends] = ord(" ")
        keep_mask = self.inside.copy()
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def with_end_marks(
        self, values: np.ndarray, end_marker: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word ``values`` with ``end_marker`` after each text, and per-text offsets."""
        return np.insert(values, self.offsets[1:], end_marker), sizes_to_offsets(
            self.counts + 1
        )

    def spans_by_text(
        self, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group sorted word ranges into one list per text, with text-relative ``start`` and ``end``."""
        text_offsets = self.offsets[self.owners[starts]]
        relative_bounds = [
            pa.array(indices - text_offsets, pa.int32()) for indices in (starts, ends)
        ]
        spans = pa.StructArray.from_arrays(
            [*relative_bounds, *fields.values()], ["start", "end", *fields]
        )
        return list_column(np.searchsorted(starts, self.offsets), spans)
