"""Test the array helpers against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import connected_components, documents, generate_text, windows
from tests.support import assert_rows
from tetralens.llm import documents as keys
from tetralens.llm import tallies
from tetralens.llm.batches import segment_sums, slice_batches
from tetralens.llm.forests import SpanningForest
from tetralens.llm.hashes import SortedHashIndex
from tetralens.llm.samples import sample_by_label
from tetralens.llm.words import WordSpans

TEXT_FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"abcdefgh",
    b"y" * 61,
    b" ",
    b"\n",
    b"\x0b",
    b"\x1c",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(b"".join), max_size=5
)
HASHES = st.lists(st.sampled_from([0, 1, 2, 2**64 - 1]) | st.integers(0, 2**64 - 1))


def same_partition(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_word_and_window_hashes_are_equal_iff_inputs_are_equal(texts, width):
    words = WordSpans(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.joined()[0] == b"".join(word + b" " for word in expected)
    assert same_partition(words.hashes.tolist(), expected)
    hashes = words.rolling.windows(width)[words.windows(width)[0]].tolist()
    assert same_partition(
        hashes, [w for text in texts for w in windows(text.split(), width)]
    )


@settings(deadline=None)
@given(HASHES, HASHES)
def test_sorted_hash_index_matches_dict_lookup(stored, queries):
    stored = list(dict.fromkeys(stored))
    index = SortedHashIndex(np.array(stored, np.uint64), np.arange(len(stored)))
    query_indices, positions = index.find(np.array(queries + stored, np.uint64))
    expected = {
        n: stored.index(key) for n, key in enumerate(queries + stored) if key in stored
    }
    assert (
        dict(
            zip(
                query_indices.tolist(),
                index.columns[0][positions].tolist(),
                strict=True,
            )
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=20))
)
def test_spanning_forest_matches_connected_components(batches):
    forest = SpanningForest(40)
    for edges in batches:
        forest.join(*np.array(edges, int).reshape(-1, 2).T)
    expected = connected_components(
        range(40), [edge for edges in batches for edge in edges]
    )
    assert forest.roots(np.arange(40)).tolist() == list(expected.values())


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.arange(1, 6), np.array([0, 0, 2, 2, 4, 4])).tolist() == [
        0,
        3,
        0,
        7,
        0,
    ]


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": [b"ab", None, b"c" * 50, b"", b"de", b"f"]})
    parts = [
        part["text"].to_pylist()
        for part in slice_batches([batch, batch[:0]], "text", 4)
    ]
    assert parts == [[b"ab", None, b"c" * 50], [b"", b"de", b"f"]]


def test_partial_counts_sum_to_totals_across_flushes(monkeypatch):
    monkeypatch.setattr(tallies, "BUFFER_KEYS", 10)
    chunks = [np.arange(size) % 4 for size in (7, 0, 9, 3)]
    totals = Counter()
    for values, counts in tallies.partial_counts(chunks):
        totals.update(dict(zip(values.tolist(), counts.tolist(), strict=True)))
    assert totals == Counter(np.concatenate(chunks).tolist())


def test_saturated_bitmap_does_not_change_join_results(spark, monkeypatch):
    left_df = spark.range(500)
    right_df = spark.range(0, 600, 7).selectExpr("id", "-id AS note")
    expected = [(n, None if n % 7 else -n) for n in range(500)]
    assert keys.prefilter_by_key(left_df, right_df, "id").count() < 80
    for bitmap_words in (keys.BITMAP_WORDS, 1):
        monkeypatch.setattr(keys, "BITMAP_WORDS", bitmap_words)
        assert_rows(keys.sparse_left_join(left_df, right_df, "id"), expected)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n % 150, 20), "de" if n % 10 == 0 else "en")
        for n in range(300)
    ]
    rows += [(300, "no label"), (301, "", "es"), (302, "x" * 5_000, "de")]
    labels, sample_df = sample_by_label(documents(spark, rows), "lang", 2_000)
    sampled_rows = sample_df.collect()
    assert labels == ["de", "en"] and len(set(sampled_rows)) == len(sampled_rows)
    for label in (0, 1):
        assert (
            800
            < sum(len(row.text) for row in sampled_rows if row.label == label)
            <= 1_000
        )
    assert_rows(
        sample_by_label(documents(spark, rows[::-1], 5), "lang", 2_000)[1], sampled_rows
    )
