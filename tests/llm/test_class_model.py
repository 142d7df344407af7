import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text, words_of
from tests.support import assert_matches_sql, assert_rows
from tetralens.definitions import load_sql_definition
from tetralens.llm import class_model
from tetralens.llm.class_model import fit_class_model, score_texts
from tetralens.llm.queries import class_model_scores
from tetralens.llm.word_classes import log_likelihood, compute_move_gains

# Toy grammar: each sentence takes one word from each list, in order.
PARTS_OF_SPEECH = [
    "the a this that".split(),
    "cat dog bird fish horse".split(),
    "sleeps runs eats sings".split(),
]


def generate_sentences(seed, count):
    rng = np.random.default_rng(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def test_move_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(3)
    counts = rng.poisson(2.0, (9, 9)).astype(float)
    assignments = rng.integers(4, size=9)

    def count_class_bigrams(classes):
        return np.eye(4)[classes].T @ counts @ np.eye(4)[classes]

    off_diagonal = counts - np.diag(np.diag(counts))
    membership = np.eye(4)[assignments]
    class_counts = count_class_bigrams(assignments)
    gains = compute_move_gains(
        class_counts,
        assignments,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        np.diag(counts),
    )
    for unit, target in np.ndindex(9, 4):
        new_assignments = np.where(np.arange(9) == unit, target, assignments)
        delta = log_likelihood(count_class_bigrams(new_assignments)) - log_likelihood(
            class_counts
        )
        assert gains[unit, target] - gains[unit, assignments[unit]] == pytest.approx(
            delta, abs=1e-9
        )


def test_exchange_clustering_recovers_parts_of_speech(spark):
    docs = documents(spark, [(n, generate_sentences(n, 6)) for n in range(200)])
    model = fit_class_model(docs, classes=4, rounds=12)
    class_sets = []
    for words in PARTS_OF_SPEECH:
        units, _ = model.lexicon.look_up(
            class_model.hash_tokens([" ".join(words).encode()])[0]
        )
        class_sets.append(set(model.class_of_unit[units[:-1]].tolist()))
    assert [len(classes) for classes in class_sets] == [1, 1, 1] and len(
        set.union(*class_sets)
    ) == 3
    assert model.transitions.sum(axis=-1) == pytest.approx(1)

    eval_rows = [
        (0, generate_sentences(999, 6)),
        (1, " ".join(reversed(generate_sentences(999, 6).split()))),
    ]
    fluent_row, reversed_row = sorted(
        score_texts(documents(spark, eval_rows), model).collect()
    )
    assert fluent_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < fluent_row.base_score < fluent_row.score
    assert fluent_row.perplexity == pytest.approx(
        80 ** (6 / 19) * (6**6 / 5**5) ** (1 / 19), rel=0.05
    )


def test_frequent_words_are_clustered_individually_by_context(spark, monkeypatch):
    monkeypatch.setattr(class_model, "MAX_BROADCAST_WORDS", 100)
    # The vocabulary exceeds 16-bit ids. All words share a suffix, so only context separates them.
    words = [f"w{n}xx" for n in range(66_000)]
    phrases = [
        f"the {word} runs" if n % 2 else f"we {word} it" for n, word in enumerate(words)
    ]
    rows = [(n, " ".join(phrases[n % 11 :: 11])) for n in range(55)]
    model = fit_class_model(documents(spark, rows), classes=8, order=2)
    units, _ = model.lexicon.look_up(
        class_model.hash_tokens([" ".join(words).encode()])[0][:-1]
    )
    assert len(set(units.tolist())) == len(words)
    verb_classes, noun_classes = (
        set(model.class_of_unit[units[parity::2]].tolist()) for parity in (0, 1)
    )
    assert verb_classes.isdisjoint(noun_classes)
    assert model.class_words.sum() == len(words) + 5


@pytest.mark.usefixtures("large_scale")
def test_counts_are_exact_for_broadcast_and_joined_words(spark, monkeypatch):
    monkeypatch.setattr(class_model, "MAX_BROADCAST_WORDS", 100)
    training_rows = [(n, generate_text(n, 90)) for n in range(40)] + edge_case_rows()
    rows = [
        *training_rows,
        (50, "Unseen UNSEEN " * 500),
        (51, generate_text(51, 90).upper()),
    ]
    counts = Counter(
        token for _, text in training_rows for token in [*words_of(text, True), "end"]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words_of(text, True), "end"]]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts).item(),
                base_score,
            )
        )

    model = fit_class_model(
        documents(spark, training_rows), classes=3, order=2, rounds=1
    )
    assert len(model.lexicon.common) <= 100
    assert (model.class_tokens.sum(), model.class_words.sum()) == (
        counts.total(),
        len(counts),
    )
    scores = score_texts(documents(spark, rows), model).collect()
    assert_rows([row[:4] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_training_set_yields_uniform_model(spark):
    model = fit_class_model(documents(spark, []), classes=10)
    assert_rows(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, -3.0, 10.0)]
    )
    assert score_texts(documents(spark, []), model).collect() == []


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    scores = class_model_scores(spark, data_dir)
    unigram_scores = scores.drop("score", "perplexity")
    assert_matches_sql(
        unigram_scores, load_sql_definition("llm/unigram_scores"), data_dir
    )
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.95
