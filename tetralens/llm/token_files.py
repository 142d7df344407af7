"""Compressed binary storage for token ids, with random access.

A dataset is a folder containing ``data/*.pfor`` and a ``manifest.parquet`` table that records each
file's offset in the global token stream. The manifest is written last, and files it does not list
are ignored. Each file has the following little-endian layout:

1. data: the concatenated token ids of whole documents, in ``tetralens.llm.pfor`` blocks;
2. block index: the start offset of each block, plus the end offset of the last (uint64);
3. document index: document id (int64), id validity flag (1 byte) and end token offset (int64);
4. footer: the block and document counts (uint64), and ``MAGIC``.
"""

import struct
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.llm.batches import (
    binary_column,
    sizes_to_offsets,
    runs,
    iter_text_chunks,
    as_utf8_bytes,
)
from tetralens.llm.documents import doc_id
from tetralens.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from tetralens.llm.tokenizing import broadcast_encoder
from tetralens.operators.ordering import with_running_sums
from tetralens.operators.python_tasks import Batches, Columns, map_batches
from tetralens.sources.filesystem import qualify_path
from tetralens.sources.scratch import materialize
from tetralens.sources.tables import ResultFolder, read_table
from tetralens.sources.task_files import new_file, open_file

MAGIC = b"TLPFOR01"
MANIFEST_COLUMNS = {
    "file": "string",
    "documents": "bigint",
    "tokens": "bigint",
    "start": "bigint",
}

_FOOTER_STRUCT = struct.Struct("<QQ8s")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_READ_BATCH_TOKENS = 2**20

# (document ids, concatenated token ids, per-document token offsets)
_EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90.0,
    file_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write to a new folder and return the manifest.

    Documents are sorted by ``doc_id`` ascending, nulls first, with ties broken by text hash.
    Duplicate rows are preserved, and a null or empty text is encoded as ``end_id`` alone. The
    writer rolls over to a new file once the current one has at least ``file_tokens`` tokens.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output = ResultFolder(spark, folder)
    data_dir = f"{qualify_path(spark, folder)}/data"
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        chunks = iter_text_chunks(batches)
        encoded = (
            (batch["doc_id"], *get_encoder().encode(texts, end_id))
            for batch, texts in chunks
        )
        for file_index, first_chunk in zip(count(), encoded):
            name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.pfor"
            with new_file(f"{data_dir}/{name}") as file:
                sizes = _write_file(
                    file, chain([first_chunk], encoded), percentile, file_tokens
                )
            yield [[name], *[[size] for size in sizes]]

    sort_keys = ["doc_id", F.xxhash64("text")]
    ordered = (
        docs.select(doc_id(), as_utf8_bytes())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = materialize(
        map_batches(
            ordered, write_partition, "file string, documents long, tokens long"
        )
    )
    running_totals = with_running_sums(files, ["file"], ["tokens"])
    manifest = running_totals.selectExpr(
        "file", "documents", "tokens", "running_tokens - tokens AS start"
    )
    return output.write("manifest", manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` is a binary column of packed little-endian uint32 values.
    """
    data_dir = f"{qualify_path(spark, folder)}/data"

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{data_dir}/{entry['file']}") as file:
                for doc_ids, ids, offsets in TokenFile(file).documents():
                    ids_column = binary_column(offsets - offsets[0], ids)
                    yield doc_ids, entry["start"] + offsets[:-1], np.diff(
                        offsets
                    ), ids_column

    manifest = read_table(spark, folder, "manifest", MANIFEST_COLUMNS)
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return map_batches(
        partitioned,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access reader for a token file. Only the indexes are held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - _FOOTER_STRUCT.size
        if (
            footer_start < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("This is not a complete token file")
        num_blocks, num_docs, _ = _FOOTER_STRUCT.unpack(
            file.read_at(_FOOTER_STRUCT.size, footer_start)
        )
        block_bytes = 8 * (num_blocks + 1)
        document_bytes = _DOCUMENT_DTYPE.itemsize * num_docs
        indexes = file.read_at(
            block_bytes + document_bytes, footer_start - block_bytes - document_bytes
        )
        self._file = file
        self._blocks = np.frombuffer(indexes, "<i8", num_blocks + 1)
        self._documents = np.frombuffer(indexes, _DOCUMENT_DTYPE, num_docs, block_bytes)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first_block, skip = divmod(start, BLOCK_VALUES)
        offsets = self._blocks[first_block : -(-end // BLOCK_VALUES) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[skip : skip + end - start]

    def documents(self) -> Iterator[_EncodedChunk]:
        """Yield all documents in chunks, with token offsets relative to the start of the file."""
        offsets = np.concatenate([[0], self._documents["end"]])
        for first, size in zip(*runs(offsets[:-1] // _READ_BATCH_TOKENS), strict=True):
            entries = self._documents[first : first + size]
            chunk_offsets = offsets[first : first + size + 1]
            doc_ids = pa.array(entries["id"].copy(), mask=~entries["has_id"])
            yield doc_ids, self.ids(chunk_offsets[0], chunk_offsets[-1]), chunk_offsets


def _write_file(
    file: pa.NativeFile,
    chunks: Iterator[_EncodedChunk],
    percentile: float,
    file_tokens: int,
) -> tuple[int, int]:
    """Write chunks until ``file_tokens`` is reached, and return the document and token counts."""
    block_sizes = []
    entries = []
    num_tokens = 0
    remainder = np.zeros(0, "<u4")

    def write_blocks(values: np.ndarray) -> None:
        data, sizes = encode_blocks(values, percentile)
        file.write(data)
        block_sizes.append(sizes)

    for doc_ids, ids, offsets in chunks:
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), num_tokens + offsets[1:]]
        entries.append(
            np.rec.fromarrays([np.array(c) for c in columns], dtype=_DOCUMENT_DTYPE)
        )
        num_tokens += len(ids)
        pending = np.concatenate([remainder, ids])
        full_blocks, remainder = np.split(
            pending, [len(pending) - num_tokens % BLOCK_VALUES]
        )
        write_blocks(full_blocks)
        if num_tokens >= file_tokens:
            break
    write_blocks(remainder)
    block_index = sizes_to_offsets(np.concatenate(block_sizes))
    doc_index = np.concatenate(entries)
    file.write(block_index.astype("<i8").tobytes() + doc_index.tobytes())
    file.write(_FOOTER_STRUCT.pack(len(block_index) - 1, len(doc_index), MAGIC))
    return len(doc_index), num_tokens
