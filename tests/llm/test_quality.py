"""Tests for text quality scoring. The low-quality texts in this module are synthetic."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    windows,
    words_of,
)
from tetralens.llm import kneser_ney, ngram_counts
from tetralens.llm.batches import map_texts
from tetralens.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    OPEN_VOCABULARY_SIZE,
    fit_kneser_ney,
)
from tetralens.llm.words import WordSpans
from tetralens.operators.frames import estimate_size_bytes, create_literal_df


def reference_counts(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    window_counts = Counter(windows(words, 5))
    repeated_positions = {
        n + k
        for n, w in enumerate(windows(words, 5))
        if window_counts[w] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


class ReferenceKneserNey:
    """Dict-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts, self.discounts[n] = (
                Counter(counts.values()),
                FALLBACK_DISCOUNTS,
            )
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        return windows(
            ["start"] * (self.order - 1) + words_of(text) + ["end"], self.order
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / OPEN_VOCABULARY_SIZE
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(n, 3) - 1]
            for word, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - word_discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def log_perplexity(self, text):
        return -np.mean(
            [math.log10(self.probability(ngram)) for ngram in self.ngrams(text)]
        )


def test_hashed_model_matches_reference_probabilities(spark):
    corpora = [[generate_text(n, 150) for n in range(60)], ["a b a b c", "", "a b"]]
    rows = [
        (model_id, text.encode())
        for model_id, texts in enumerate(corpora)
        for text in texts
    ]
    fitted = fit_kneser_ney(
        create_literal_df(spark, rows, "model int, text binary"), order=3
    )
    eval_texts = [
        "",
        "a b c d",
        generate_text(0, 150),
        generate_text("new", 60),
        "never seen",
    ]
    for model_id, texts in enumerate(corpora):
        reference = ReferenceKneserNey(texts, 3)
        actual = fitted.log_perplexities(
            WordSpans([text.encode() for text in eval_texts]), np.full(5, model_id)
        )
        assert actual == pytest.approx(
            [reference.log_perplexity(text) for text in eval_texts], rel=1e-5
        )
        assert (reference.discounts[2] == FALLBACK_DISCOUNTS) == (model_id == 1)
        vocabulary, context = (
            reference.followers[()],
            reference.ngrams(texts[0])[2][:-1],
        )
        unseen_mass = (OPEN_VOCABULARY_SIZE - len(vocabulary)) * reference.probability(
            (*context, None)
        )
        seen_mass = sum(reference.probability((*context, word)) for word in vocabulary)
        assert seen_mass + unseen_mass == pytest.approx(1)


BOILERPLATE = [generate_text(f"boilerplate {n}", 6) for n in range(20)]
CLEAN_ROWS = [
    (n, f"{generate_text(n, 300, language)}\n{BOILERPLATE[n // 2 % 20]}", language)
    for n, language in enumerate(["en", "de"] * 300)
]
CASES = {
    "gibberish": (700, " ".join(f"q{n}zx" for n in range(300)), "en"),
    "wrong language": (701, generate_text(701, 300, "de"), "en"),
    "boilerplate": (702, " ".join(BOILERPLATE), "en"),
    "near copy of a sampled text": (
        703,
        replace_random_words(CLEAN_ROWS[0][1], 1, 3),
        "en",
    ),
    "no model": (704, generate_text(704, 300, "es"), "es"),
}
DUPLICATE_ROWS = [(n, generate_text("hot", 300), "en") for n in range(1_000, 2_000)]
ROWS = [
    *CLEAN_ROWS,
    *CASES.values(),
    *DUPLICATE_ROWS,
    *[(*row, "en") for row in edge_case_rows()],
    *edge_case_rows(9_500),
]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_sharded_model_is_compact_and_matches_reference_scores(
    spark, monkeypatch, order
):
    corpora = [
        [generate_text(f"{model_id} {n}", 300) for n in range(100)]
        for model_id in (0, 1)
    ]
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(kneser_ney, "SHARD_ENTRIES", 7_000 * order)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    rows = [
        (model_id, text.encode())
        for model_id, texts in enumerate(corpora)
        for text in texts
    ]
    fitted = fit_kneser_ney(
        create_literal_df(spark, rows, "model int, text binary"), order
    )
    references = [ReferenceKneserNey(texts, order) for texts in corpora]
    num_ngrams = sum(
        len(words) for model in references for words in model.followers.values()
    )
    stored_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert stored_bytes < 8 * num_ngrams + 4_000 * fitted.shards

    eval_texts = [
        "",
        "never seen",
        corpora[0][0],
        corpora[1][0],
        *[generate_text(n, 60) for n in range(4)],
    ]
    rows = [(n, 0, text.encode()) for n, text in enumerate(eval_texts)]
    texts = create_literal_df(spark, rows, "id int, pair int, text binary")
    monkeypatch.setattr(kneser_ney, "MIN_PASS_BYTES", estimate_size_bytes(texts))
    schema = "id int, even double, odd double"
    scores_df = fitted.score(
        texts, "pair", lambda batch, _, scores: [batch["id"], *scores], schema
    )
    expected = [
        [model.log_perplexity(text) for model in references] for text in eval_texts
    ]
    assert np.array(sorted(scores_df.collect()))[:, 1:] == pytest.approx(
        np.array(expected), rel=1e-6
    )


def test_lower_order_ngrams_are_shuffled_in_passes_and_scoring_passes_share_a_scan(
    spark, monkeypatch
):
    def finish_spy(records, shards, part, n):
        parts_by_order[n].append(part)
        return original_finish(records, shards, part, n)

    def count_rows_read(batch, _):
        rows_read.add(len(batch))
        return batch.columns

    parts_by_order = defaultdict(list)
    original_finish = ngram_counts._finish
    monkeypatch.setattr(ngram_counts, "_finish", finish_spy)
    monkeypatch.setattr(ngram_counts, "MIN_PASS_SHARDS", 2)
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(kneser_ney, "SHARD_ENTRIES", 1_600)
    corpora = [
        [generate_text(f"{model_id} {n}", 100) for n in range(20)]
        for model_id in (0, 1)
    ]
    rows = [
        (model_id, text.encode())
        for model_id, texts in enumerate(corpora)
        for text in texts
    ]
    fitted = fit_kneser_ney(create_literal_df(spark, rows, "model int, text binary"), 3)
    assert [len(part) for part in parts_by_order[1]] == [2, 1]

    eval_texts = ["", *corpora[0], generate_text("new", 60)]
    rows_read = spark.sparkContext.accumulator(0)
    rows = [(n, 0, text.encode()) for n, text in enumerate(eval_texts)]
    input_schema = "id int, p int, text binary"
    texts = map_texts(
        create_literal_df(spark, rows, input_schema), count_rows_read, input_schema
    )
    monkeypatch.setattr(kneser_ney, "MIN_PASS_BYTES", estimate_size_bytes(texts) // 3)
    schema = "id int, even double, odd double"
    scores_df = fitted.score(
        texts, "p", lambda batch, _, scores: [batch["id"], *scores], schema
    )
    references = [ReferenceKneserNey(corpus, 3) for corpus in corpora]
    expected = [
        [model.log_perplexity(text) for model in references] for text in eval_texts
    ]
    assert np.array(sorted(scores_df.collect()))[:, 1:] == pytest.approx(
        np.array(expected), rel=1e-6
    )
    assert rows_read.value == 2 * len(eval_texts)
