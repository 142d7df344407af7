"""Patched frame-of-reference (PFOR) codec for uint32 values (Żukowski et al., 2006).

Each block holds 128 values. All fields are little-endian:

=================  ==========================================================================
4 bytes            base: the minimum value, subtracted from every value in the block
1 byte             bit width
1 byte             number of exceptions (values that exceed the bit width)
1 byte             number of bytes used to store each exception's high bits
16 * width bytes   low bits of every value, least significant first
per exception      index within the block (1 byte), followed by the high bits
=================  ==========================================================================
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tetralens.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode_blocks(
    values: np.ndarray, percentile: float = 90.0
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the concatenated block bytes and the size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. A
    partial final block is padded with its minimum value.
    """
    pad_length = -len(values) % BLOCK_VALUES
    if pad_length:
        pad_value = values[pad_length - BLOCK_VALUES :].min()
        values = np.concatenate([values, np.full(pad_length, pad_value)])
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK_VALUES)
    bases = blocks.min(axis=1)
    deltas = blocks - bases[:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    widths = _bit_lengths(
        sorted_deltas[:, max(math.ceil(percentile / 100 * BLOCK_VALUES), 1) - 1]
    )
    high_bytes = (_bit_lengths(sorted_deltas[:, -1]) - widths + 7) // 8
    low_masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    exception_blocks, exception_positions = np.divmod(
        np.flatnonzero(deltas > low_masks), BLOCK_VALUES
    )
    exception_counts = np.bincount(exception_blocks, minlength=len(blocks))

    sizes = (
        _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * widths
        + exception_counts * (1 + high_bytes)
    )
    offsets = sizes_to_offsets(sizes)
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    headers = np.rec.fromarrays(
        [bases, widths, exception_counts, high_bytes], dtype=_HEADER_DTYPE
    )
    data[_header_byte_indices(starts)] = np.frombuffer(headers.tobytes(), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        byte_windows = sliding_window_view(data, _BYTES_PER_BIT * width, writeable=True)
        low_bits = deltas[block_indices] & low_masks[block_indices]
        byte_windows[starts[block_indices] + _HEADER_DTYPE.itemsize] = _pack_bits(
            low_bits, width
        )
    entry_offsets = _exception_offsets(starts, widths, exception_counts, high_bytes)
    data[entry_offsets] = exception_positions
    high_bits = (
        deltas[exception_blocks, exception_positions] >> widths[exception_blocks]
    )
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[exception_blocks] > byte
        data[entry_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` and return their values, including padding."""
    headers = data[_header_byte_indices(starts)].view(_HEADER_DTYPE)
    widths, exception_counts, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    blocks = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        byte_windows = sliding_window_view(data, _BYTES_PER_BIT * width)
        blocks[block_indices] = _unpack_bits(
            byte_windows[starts[block_indices] + _HEADER_DTYPE.itemsize], width
        )
    entry_offsets = _exception_offsets(starts, widths, exception_counts, high_bytes)
    exception_blocks = np.repeat(np.arange(len(starts)), exception_counts)
    high_bits = np.zeros(len(entry_offsets), np.int64)
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[exception_blocks] > byte
        high_bits[has_byte] |= (
            data[entry_offsets[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    blocks[exception_blocks, data[entry_offsets]] |= (
        high_bits << widths[exception_blocks]
    ).astype(np.uint32)
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)


def _header_byte_indices(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()


def _exception_offsets(
    starts: np.ndarray,
    widths: np.ndarray,
    exception_counts: np.ndarray,
    high_bytes: np.ndarray,
) -> np.ndarray:
    section_starts = starts + _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths
    entry_indices = concat_ranges(np.zeros_like(exception_counts), exception_counts)
    return np.repeat(section_starts, exception_counts) + entry_indices * np.repeat(
        1 + high_bytes, exception_counts
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` 32-bit words, vectorized across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 32)
        words[word_index] |= lane << shift
        if shift + width > 32:
            words[word_index + 1] |= lane >> (32 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 32)
        np.right_shift(words[word_index], shift, out=lane)
        if shift + width > 32:
            lane |= words[word_index + 1] << (32 - shift)
    lanes &= np.uint32(2**width - 1)
    return lanes.T.reshape(len(packed), BLOCK_VALUES)
