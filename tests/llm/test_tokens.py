import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Metaspace

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, generate_text
from tests.support import assert_rows
from tetralens.llm import tokenizing
from tetralens.llm.batches import sizes_to_offsets
from tetralens.llm.pfor import decode_blocks, encode_blocks
from tetralens.llm.queries import (
    EXPORT_TOKENIZER,
    PACKING_TOKENIZER,
    token_file_round_trip,
)
from tetralens.llm.token_files import TokenFile, read_token_files, write_token_files
from tetralens.llm.tokenizing import Encoder, tokenizer_path
from tetralens.sources.tables import read_table

TEXT_FRAGMENTS = [
    *"aZ7 \n\t\r.,!'s<|>é̸́ \x1c\x00Σİ😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]
TEXT_FRAGMENTS += [
    "<|ENDOFTEXT|>",
    "Word",
    "J\u030c",
    "j\u030c",
    *"×яßÑ#(中\u3000\u2028\x85",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
    max_size=6,
)


def reference_token_ids(tokenizer, text, eos_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode([(text or "").encode() for text in texts], 2)
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    assert actual == [reference_token_ids(tokenizer, text, 2) for text in texts]


@pytest.fixture(scope="module", params=[EXPORT_TOKENIZER, PACKING_TOKENIZER])
def encoder_and_tokenizer(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return Encoder(tokenizer.to_str()), tokenizer


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_cached_encoding_matches_full_text_tokenization(encoder_and_tokenizer, texts):
    assert encoder_and_tokenizer[0].cuts_words
    assert_matches_tokenizer(*encoder_and_tokenizer, texts)


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 256)
    monkeypatch.setattr(tokenizing, "CACHE_IDS", 200)
    tokenizer = Tokenizer.from_file(tokenizer_path(EXPORT_TOKENIZER))
    encoder = Encoder(tokenizer.to_str())
    for seed, num_words in enumerate([30, 30, 30, 30, 2_000, 30, 0, 30]):
        assert_matches_tokenizer(encoder, tokenizer, [generate_text(seed, num_words)])


def test_unsupported_tokenizers_fall_back_to_full_text_encoding():
    phrase_tokenizer, metaspace_tokenizer = (
        Tokenizer.from_file(tokenizer_path(EXPORT_TOKENIZER)) for _ in "ab"
    )
    phrase_tokenizer.add_tokens(["same line"])
    metaspace_tokenizer.pre_tokenizer = Metaspace(replacement="Ġ", split=False)
    for tokenizer in (phrase_tokenizer, metaspace_tokenizer):
        encoder = Encoder(tokenizer.to_str())
        assert not encoder.cuts_words
        assert_matches_tokenizer(encoder, tokenizer, EDGE_CASE_TEXTS)


@settings(deadline=None)
@given(st.integers(0, 700), st.integers(0, 32), st.integers(0, 32), st.integers(0, 100))
def test_pfor_blocks_round_trip(count, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng([count, typical_bits, outlier_bits])
    values = rng.integers(
        2 ** np.where(rng.random(count) < 0.08, outlier_bits, typical_bits)
    )
    values += rng.integers(2**32 - values.max(initial=0))
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_pfor_block_matches_documented_layout():
    values = 1_000 + np.arange(128) % 4
    values[5] = 1_000 + (0x1234 << 2 | 1)
    header = struct.pack("<IBBB", 1_000, 2, 1, 2)
    exception = struct.pack("<BH", 5, 0x1234)
    assert (
        encode_blocks(values)[0].tobytes()
        == header + bytes([0b11_10_01_00]) * 32 + exception
    )


def test_token_files_store_all_rows_in_order_and_support_random_access(spark, tmp_path):
    rows = [
        (n * 7_919 % 1_009, generate_text(n, n % 90)) for n in range(300)
    ] + edge_case_rows()
    output_dir = str(tmp_path / "token files%")
    tokenizer_file = tokenizer_path(EXPORT_TOKENIZER)
    manifest = sorted(
        write_token_files(
            documents(spark, rows), output_dir, tokenizer_file, 2, 90, 500
        ).collect()
    )
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, reference_token_ids(tokenizer, text, 2)) for doc_id, text in rows
    ]
    assert_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        expected,
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored_rows] == sizes_to_offsets(
        [r.n_tokens for r in stored_rows]
    )[:-1].tolist()
    assert any(entry.file.endswith("00001.pfor") for entry in manifest)

    token_stream = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4")
    entry = manifest[1]
    content = Path(output_dir, "data", entry.file).read_bytes()
    for start, end in [(0, 1), (127, 129), (128, 256), (300, entry.tokens)]:
        actual = TokenFile(pa.BufferReader(content)).ids(start, end)
        assert (
            actual.tolist()
            == token_stream[entry.start + start : entry.start + end].tolist()
        )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, tokenizer_file, 2)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(EXPORT_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_round_trip_on_documents_table(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(EXPORT_TOKENIZER))
    expected = []
    start = 0
    for row in sorted(read_table(spark, data_dir, "documents").collect()):
        ids = np.array(reference_token_ids(tokenizer, row.text, 2), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(token_file_round_trip(spark, data_dir), expected)
