"""Text-only language classifier: naive Bayes over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tetralens.llm.batches import collect_arrays, iter_text_chunks
from tetralens.llm.samples import sample_by_label
from tetralens.llm.tallies import partial_counts
from tetralens.operators.python_tasks import Batches, Columns, map_batches

UNDETERMINED = "und"

_NGRAM, _FEATURE_BITS = 3, 16
_NUM_FEATURES = 2**_FEATURE_BITS
# Probability mass that each language reserves for trigrams unseen in its training sample.
_SMOOTHING_WEIGHT = 0.05
_LETTER_TRANSLATION_TABLE = bytes(
    value if value > 127 or bytes([value]).isalpha() else 32 for value in range(256)
)
_FEATURE_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios for each trigram and language, relative to random bytes.

    The last language is ``UNDETERMINED``, which models random bytes. It scores highest when a text
    resembles no other language, such as when its script is missing from the training sample.
    """

    languages: list[str]
    weights: np.ndarray

    def log_likelihoods(self, text: bytes) -> tuple[np.ndarray, int]:
        """Return the whole text's log-likelihood ratio for each language, and its trigram count."""
        features = _extract_trigram_features(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch_weights = self.weights.take(
                features[start : start + _FEATURE_BATCH_SIZE], axis=0
            )
            total += np.ones(len(batch_weights), np.float32) @ batch_weights
        # The trigrams overlap, so each byte has been counted three times.
        return total / _NGRAM, len(features)


def fit_text_model(docs: DataFrame, max_training_bytes: int = 8 * 2**20) -> TextModel:
    """Fit a model on at most ``max_training_bytes`` of labelled text, split evenly by ``lang``."""

    def count_trigrams(batches: Batches) -> Iterator[Columns]:
        return partial_counts(
            label * _NUM_FEATURES + _extract_trigram_features(text).astype(np.int64)
            for batch, texts in iter_text_chunks(batches)
            for label, text in zip(batch["label"].to_pylist(), texts, strict=True)
        )

    labelled_df = docs.where(docs["lang"] != UNDETERMINED)
    languages, sample_df = sample_by_label(labelled_df, "lang", max_training_bytes)
    counts_df = (
        map_batches(sample_df, count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    num_cells = (len(languages) + 1) * _NUM_FEATURES
    counts = np.bincount(*collect_arrays(counts_df), num_cells).reshape(
        -1, _NUM_FEATURES
    )
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = np.log(
        _SMOOTHING_WEIGHT + (1 - _SMOOTHING_WEIGHT) * _NUM_FEATURES * frequencies
    )
    return TextModel(
        [*languages, UNDETERMINED], np.ascontiguousarray(weights.T, np.float32)
    )


def _extract_trigram_features(text: bytes) -> np.ndarray:
    """Hash the lowercased trigram centered on each letter, treating ASCII non-letters as spaces."""
    lowercased = (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )
    padded = b" " + lowercased.translate(_LETTER_TRANSLATION_TABLE) + b"  "
    trigrams = np.ndarray(len(lowercased), "<u4", padded, strides=(1,)) & np.uint32(
        0xFFFFFF
    )
    letter_trigrams = trigrams[
        np.frombuffer(padded, np.uint8, len(lowercased), 1) != ord(" ")
    ]
    return (letter_trigrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _FEATURE_BITS)
