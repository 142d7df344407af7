"""Score texts with a class-based n-gram language model (Brown et al., 1992).

A token's probability is the probability of its class given the preceding classes, times the
probability of the word given its class. A text is tokenized into ASCII-lowercased words followed
by one end token.

Classes are assigned to *units*. Every word that meets the minimum count is its own unit, with no
cap on their number. All other words, including unseen ones, are too rare to cluster by their own
context, so they share a unit with words that have the same suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import (
    collect_arrays,
    list_column,
    map_texts,
    sizes_to_offsets,
    segment_sums,
    iter_text_chunks,
    as_utf8_bytes,
)
from tetralens.llm.documents import doc_id
from tetralens.llm.hashes import SortedHashIndex, hash_spans
from tetralens.llm.tallies import partial_counts
from tetralens.llm.word_classes import exchange_clustering, build_neighbour_table
from tetralens.llm.words import WordSpans
from tetralens.operators.python_tasks import Batches, Columns, map_batches
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize, materialize_result

ENDING_BYTES, ENDING_UNITS = 2, 2**10

# Maximum number of word counts to broadcast (about 30 MB). The rest are looked up with a join.
MAX_BROADCAST_WORDS = 2**20

_END_TOKEN = 0


@dataclass(frozen=True)
class Lexicon:
    """Counts of frequent words (``common``) and ids of words with their own unit (``placed``)."""

    common: SortedHashIndex
    placed: SortedHashIndex

    @property
    def first_ending_unit(self) -> int:
        """Id of the first suffix unit. Suffix units are numbered after word units."""
        return len(self.placed)

    def units(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unit id of each token."""
        unit_ids = self.first_ending_unit + (tokens.view(np.int64) & (ENDING_UNITS - 1))
        found, positions = self.placed.find(tokens)
        unit_ids[found] = self.placed.columns[0][positions]
        return unit_ids

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit id and count. The count is zero for words not in ``common``."""
        counts = np.zeros(len(tokens), np.int64)
        found, positions = self.common.find(tokens)
        counts[found] = self.common.columns[0][positions]
        return self.units(tokens), counts


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``rare_words`` holds the ``word, count`` rows missing from the lexicon."""

    lexicon: Lexicon
    rare_words: DataFrame
    class_of_unit: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


def fit_class_model(
    docs: DataFrame,
    classes: int = 32,
    order: int = 3,
    min_count: int = 5,
    rounds: int = 6,
) -> ClassModel:
    """Fit a model on all of ``docs``: count words, cluster them, then count class n-grams.

    Every word that occurs at least ``min_count`` times is clustered by its own context.

    Transition probabilities are interpolated with lower-order ones (Witten and Bell, 1991).
    Emission probabilities use add-one smoothing, with one extra count per class reserved for
    unseen words. Empty input produces a uniform model.
    """
    texts = docs.select(as_utf8_bytes())
    vocabulary = materialize(_count_words(texts))
    is_common = F.col("count") >= _min_broadcast_count(vocabulary)
    lexicon = _build_lexicon(
        vocabulary.where(is_common), vocabulary.where(F.col("count") >= min_count)
    )
    n_units = lexicon.first_ending_unit + ENDING_UNITS
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def iter_unit_ids(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, chunk in iter_text_chunks(batches):
            tokens, offsets = hash_tokens(chunk)
            yield broadcast_lexicon.value.units(tokens), offsets

    def iter_bigrams(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # np.roll wraps around, so every text is also preceded by an end token.
        return ((np.roll(units, 1), units) for units, _ in iter_unit_ids(batches))

    def count_class_ngrams(batches: Batches) -> Iterator[Columns]:
        table = np.zeros(np.prod(shape), np.int64)
        for units, offsets in iter_unit_ids(batches):
            table += np.bincount(
                _ngram_cell_indices(class_of_unit[units], offsets, shape),
                minlength=len(table),
            )
        yield np.flatnonzero(table), table[table > 0]

    neighbours = materialize_result(
        docs.sparkSession, lambda: build_neighbour_table(texts, iter_bigrams, n_units)
    )
    class_of_unit = exchange_clustering(neighbours, n_units, classes, rounds)
    shape = (classes + 1,) * (order - 1) + (classes,)
    ngrams = (
        map_batches(texts, count_class_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    counts = np.bincount(*collect_arrays(ngrams), np.prod(shape)).reshape(shape)
    rare_words = vocabulary.where(~is_common)
    return ClassModel(
        lexicon,
        rare_words,
        class_of_unit,
        _witten_bell_smooth(counts),
        class_tokens=counts.reshape(-1, classes).sum(axis=0),
        class_words=_count_words_per_class(lexicon, rare_words, class_of_unit, classes),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score every row, including rows with null or duplicate ids.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability of the text), ``perplexity``, and ``base_score`` (the log10 probability under a
    unigram baseline with add-one smoothing). A null or empty text is scored as a single end token.
    Other columns are ignored, and empty input produces an empty result.
    """
    tables = (
        model.lexicon,
        model.class_of_unit,
        np.log10(model.transitions / _class_denominators(model)),
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)

    def score_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        lexicon, class_of_unit, class_scores = broadcast_tables.value
        tokens, offsets = hash_tokens(texts)
        units, counts = lexicon.look_up(tokens)
        cell_indices = _ngram_cell_indices(
            class_of_unit[units], offsets, class_scores.shape
        )
        rare_offsets = sizes_to_offsets(segment_sums(counts == 0, offsets))
        return [
            batch["doc_id"],
            np.diff(offsets),
            segment_sums(np.log10(counts + 1), offsets, float),
            segment_sums(class_scores.take(cell_indices), offsets, float),
            list_column(rare_offsets, tokens[counts == 0].view(np.int64)),
        ]

    schema = "doc_id long, n_tokens long, word_score double, class_score double, rare array<long>"
    scored = map_texts(docs.select(doc_id(), as_utf8_bytes()), score_batch, schema)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_tokens = scored.select("row", F.explode("rare").alias("word"))
    rare_sums = (
        lookup_join(rare_tokens, model.rare_words, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(count + 1)) AS rare_score"),
        )
    )
    word_score = F.col("word_score") + F.zeroifnull("rare_score")
    total_score = word_score + F.col("class_score")
    unigram_mass = float(model.class_tokens.sum() + model.class_words.sum() + 1)
    return (
        scored.withColumn("rare", F.size("rare"))
        .join(rare_sums, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            F.expr("n_tokens - rare + zeroifnull(rare_known) AS n_known"),
            (word_score - F.col("n_tokens") * F.log10(F.lit(unigram_mass))).alias(
                "base_score"
            ),
            total_score.alias("score"),
            F.pow(10.0, -total_score / F.col("n_tokens")).alias("perplexity"),
        )
    )


def hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. A hash's low bits come from the word's suffix."""
    words = WordSpans(texts, lower=True)
    suffix_starts = np.maximum(words.starts, words.ends - ENDING_BYTES)
    suffix_mask = np.uint64(ENDING_UNITS - 1)
    suffix_hashes = hash_spans(words.buffer, suffix_starts, words.ends) & suffix_mask
    return words.with_end_marks(
        (words.hashes & ~suffix_mask) | suffix_hashes, _END_TOKEN
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        hashed_chunks = (hash_tokens(chunk) for _, chunk in iter_text_chunks(batches))
        return partial_counts(tokens.view(np.int64) for tokens, _ in hashed_chunks)

    partition_counts = map_batches(texts, count_partition, "word long, count long")
    return partition_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _min_broadcast_count(vocabulary: DataFrame) -> int:
    """Return the lowest power-of-two count threshold met by at most ``MAX_BROADCAST_WORDS``."""
    histogram = vocabulary.groupBy(F.length(F.bin("count"))).agg(F.count("*")).collect()
    total_words = 0
    for bit_length, n_words in sorted(histogram, reverse=True):
        total_words += n_words
        if total_words > MAX_BROADCAST_WORDS:
            return 2**bit_length
    return 1


def _build_lexicon(common_words: DataFrame, unit_words: DataFrame) -> Lexicon:
    words, counts = collect_arrays(unit_words)
    ranked_words = words[np.lexsort((words, -counts))]
    unit_ids = np.arange(len(words), dtype=np.int32)
    return Lexicon(
        SortedHashIndex(*collect_arrays(common_words)),
        SortedHashIndex(ranked_words, unit_ids),
    )


def _ngram_cell_indices(
    classes: np.ndarray, offsets: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return each token's flat index in the n-gram table. An extra class pads each text's start."""
    history = [classes]
    for _ in shape[1:]:
        history.insert(0, np.roll(history[0], 1))
        history[0][offsets[:-1]] = shape[-1]
    return np.ravel_multi_index(history, shape)


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    lower_order = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _count_words_per_class(
    lexicon: Lexicon, rare_words: DataFrame, class_of_unit: np.ndarray, classes: int
) -> np.ndarray:
    def count_by_class(words: np.ndarray) -> np.ndarray:
        return np.bincount(
            class_of_unit[lexicon.units(words.view(np.uint64))], minlength=classes
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        return (
            (np.arange(classes), count_by_class(batch["word"].to_numpy()))
            for batch in batches
        )

    batch_counts = map_batches(
        rare_words.select("word"), count_partition, "class int, words long"
    )
    rare_counts = np.bincount(
        *collect_arrays(batch_counts.groupBy("class").sum("words")), classes
    )
    return count_by_class(lexicon.common.hashes) + rare_counts


def _class_denominators(model: ClassModel) -> np.ndarray:
    return model.class_tokens + model.class_words + 1
