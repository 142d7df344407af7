"""Tests for benchmark decontamination. The benchmark items in this module are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tetralens.llm import decontamination
from tetralens.llm.decontamination import (
    SeedIndex,
    drop_contaminated,
    find_contamination,
)
from tetralens.llm.hashes import mix64
from tetralens.llm.queries import benchmark_leaks
from tetralens.llm.tiling import greedy_string_tiling
from tetralens.llm.words import WordSpans
from tetralens.operators.frames import create_literal_df
from tetralens.sources.tables import read_table

TOKENS = st.lists(st.integers(1, 3), max_size=30)


def reference_tiles(pattern, text, min_length):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_length - 1, -1):
        for pattern_start in range(len(pattern) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    pattern[pattern_start : pattern_start + length]
                    == text[text_start : text_start + length]
                ):
                    tiles.append((pattern_start, text_start, length))
                    pattern[pattern_start : pattern_start + length] = [
                        "marked here"
                    ] * length
                    text[text_start : text_start + length] = ["marked there"] * length
    return tiles


@settings(deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_length):
    hashes = [mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text)]
    assert greedy_string_tiling(*hashes, min_length) == reference_tiles(
        pattern, text, min_length
    )


@settings(deadline=None)
@given(st.lists(TOKENS, max_size=3), st.lists(TOKENS, max_size=3))
def test_seed_index_finds_all_matches(items, texts):
    def encode_texts(sequences):
        return [b" ".join(b"%d" % token for token in tokens) for tokens in sequences]

    expected = [
        (text_index, item_id, tiles)
        for text_index, text in enumerate(texts)
        for item_id, pattern in enumerate(items)
        if (tiles := reference_tiles(pattern, text, 3))
        and 2 * sum(t[2] for t in tiles) >= len(pattern)
    ]
    index = SeedIndex(list(range(len(items))), encode_texts(items), 3)
    assert list(index.matches(WordSpans(encode_texts(texts)), 0.5)) == expected


BENCHMARK_WORDS = [f"w{n}" for n in range(40)]
BENCHMARK_ROWS = [
    (1, " ".join(BENCHMARK_WORDS)),
    (2, generate_text("item", 30)),
    (3, None),
    (4, "one"),
    (None, "a b c d e f"),
]
ROWS = [
    (1, f"{generate_text(1, 50)} {' '.join(BENCHMARK_WORDS)} {generate_text(2, 50)}"),
    (
        2,
        " ".join(
            BENCHMARK_WORDS[30:]
            + ["and"]
            + BENCHMARK_WORDS[10:30]
            + BENCHMARK_WORDS[:10]
        ),
    ),
    (3, ",\n".join(BENCHMARK_WORDS[:20]).upper()),
    (4, " ".join(BENCHMARK_WORDS[:19] * 3)),
    (5, " ".join(reversed(BENCHMARK_WORDS))),
    (6, "A, b c d e F!"),
    *[(7, generate_text("item", 30))] * 2,
    (7, "the same id with a clean text"),
    (None, generate_text("item", 30)),
    *edge_case_rows(),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    "block_bytes", [10_000, 100], ids=["one block", "several blocks"]
)
def test_detects_full_reordered_and_partial_copies(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    matches = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ROWS)
    ).collect()
    expected = [
        (1, 1, 1.0, [(0, 50, 40)]),
        (2, 1, 1.0, [(0, 31, 10), (10, 11, 20), (30, 0, 10)]),
        (3, 1, 0.5, [(0, 0, 20)]),
        (6, None, 1.0, [(0, 0, 6)]),
        *[(doc_id, 2, 1.0, [(0, 0, 30)]) for doc_id in (7, 7, None)],
    ]
    assert_rows(
        [(*row[:2], row.coverage, list(map(tuple, row.tiles))) for row in matches],
        expected,
    )


def test_drops_only_contaminated_rows(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ROWS))
    assert clean_df.dtypes == docs.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [ROWS[3], ROWS[4], ROWS[8], *edge_case_rows()],
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(ROWS)


def test_reports_all_verbatim_copies_in_documents_table(spark, data_dir):
    def load_normalized_texts(table_name):
        rows = read_table(spark, data_dir, table_name).collect()
        return {row[0]: re.sub(r"\W+", " ", f" {row.text} ") for row in rows}

    texts = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    matches = benchmark_leaks(spark, data_dir).collect()
    assert verbatim_pairs and verbatim_pairs <= {
        row[:2] for row in matches if row.coverage == 1
    }
    assert len(matches) < 1.5 * len(verbatim_pairs)
