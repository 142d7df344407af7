import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows
from tetralens.llm import packing_plan
from tetralens.llm.packing import pack_documents
from tetralens.llm.queries import PACKING_TOKENIZER, packed_pieces
from tetralens.llm.tokenizing import tokenizer_path
from tetralens.sources.tables import read_table

COUNTS = st.sampled_from([0, 0, 1, 2, 10**11]) | st.integers(0, 500)


def pack_with_window_100(docs, **options):
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), end_id=1, window=100, **options
    )


def validate_packed_sequences(pieces, texts, window):
    """Assert that each token is packed once with no gaps; return the token ids per sequence."""
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    encoded = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.length > 0 and piece.start == packed_counts[piece.doc_id]
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = encoded[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        assert piece.doc_tokens == packed_counts[piece.doc_id]
        assert (
            piece.offset == len(sequences[piece.sequence_id]) <= window - piece.length
        )
        sequences[piece.sequence_id] += ids
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def padding_ratio(sequences, window):
    return 1 - sum(map(len, sequences.values())) / (window * len(sequences))


@pytest.mark.parametrize("shape", [(30, 8), (8, 30), (20, 200)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(shape)
    matrix = rng.poisson(0.5, shape).astype(float)
    target = rng.normal(1, 3, shape[0])
    solution = packing_plan.non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and negative_gradient.max() < 1e-7
    assert negative_gradient[solution > 0] == pytest.approx(0, abs=1e-7)


def test_enumerates_all_exact_fit_patterns():
    lengths = [12, 9, 7, 6, 4, 3, 2, 1]
    candidates = [
        p for depth in (1, 2, 3) for p in combinations_with_replacement(lengths, depth)
    ]
    actual = packing_plan.enumerate_exact_patterns(12, 3, lengths)
    assert sorted(actual) == sorted(
        pattern for pattern in candidates if sum(pattern) == 12
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(COUNTS, min_size=1, max_size=24))
def test_plan_uses_every_piece_exactly_once(counts):
    used_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern, repeats in packing_plan.plan_sequences(np.array([0, *counts])).items():
        assert sum(pattern) <= len(counts) and repeats > 0
        np.add.at(used_counts, list(pattern), repeats)
    assert used_counts.tolist() == [0, *counts]


def test_nnls_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert packing_plan.plan_sequences(histogram) == {(4, 3, 3): 600}
    assert packing_plan.best_fit_decreasing(histogram).total() == 700


def test_packs_edge_case_rows_into_valid_sequences(spark):
    texts = dict(
        [*[(n, generate_text(n, n % 150)) for n in range(400)], *edge_case_rows()]
    )
    packing = pack_with_window_100(documents(spark, texts.items()))
    pieces = packing.pieces().collect()
    sequences = validate_packed_sequences(pieces, texts, 100)
    assert padding_ratio(sequences, 100) < 0.01
    for row in packing.sequences(pad_id=7).collect():
        ids = sequences.pop(row.sequence_id)
        padding = [] if len(ids).bit_count() == 1 else [7] * (100 - len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + padding and sum(
            row.lengths
        ) == len(ids)
    assert not sequences

    reordered_docs = documents(spark, reversed(texts.items()), 5)
    assert_rows(pack_with_window_100(reordered_docs).pieces(), pieces)


@pytest.mark.parametrize(("min_fill", "sequences"), [(0.97, 165), (0, 300)])
def test_splits_poorly_fitting_documents_only_to_meet_min_fill(
    spark, min_fill, sequences
):
    docs = documents(spark, [(n // 2, "a " * 54) for n in range(300)])
    packing = pack_with_window_100(docs, min_fill=min_fill)
    totals = packing.pieces().selectExpr("count(DISTINCT sequence_id)", "sum(length)")
    assert_rows(totals, [(sequences, 300 * 55)])


def test_documents_table_packs_with_under_one_percent_padding(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert (
        padding_ratio(
            validate_packed_sequences(
                packed_pieces(spark, data_dir).collect(), texts, 2048
            ),
            2048,
        )
        < 0.01
    )
