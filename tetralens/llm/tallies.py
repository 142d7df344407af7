"""Map-side aggregation of key counts, so Spark shuffles counts rather than every occurrence."""

from collections.abc import Iterable, Iterator

import numpy as np

from tetralens.llm.batches import runs

BUFFER_KEYS = 2**22


def partial_counts(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct keys and their counts, flushing about every ``BUFFER_KEYS`` keys."""
    buffer, buffered_count = [], 0
    for keys in chunks:
        buffer.append(keys)
        buffered_count += len(keys)
        if buffered_count >= BUFFER_KEYS:
            yield _flush_counts(buffer)
            buffered_count = 0
    if buffered_count:
        yield _flush_counts(buffer)


def _flush_counts(buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(buffer)
    buffer.clear()
    keys.sort()
    starts, counts = runs(keys)
    return keys[starts], counts
