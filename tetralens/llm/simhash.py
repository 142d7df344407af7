"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tetralens.llm.batches import map_texts, concat_ranges, as_utf8_bytes
from tetralens.llm.documents import DOC_KEY_SCHEMA, join_doc_results, doc_id, doc_key
from tetralens.llm.vantage_trees import build_hamming_edges
from tetralens.llm.words import WordSpans
from tetralens.operators.graph import connected_components
from tetralens.operators.python_tasks import Columns
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_simhashes(
    texts: list[bytes], shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash by a bitwise strict majority vote of its XXH64 shingle hashes.

    Shingles are lowercased (ASCII only), joined by single spaces, and weighted by frequency.
    A text shorter than one shingle is treated as a single shingle; a text with no words gets zero.
    """
    words = WordSpans(texts, lower=True)
    joined, word_offsets = words.joined()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8"
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for every input row.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Null and empty texts all have
    fingerprint zero and are grouped normally. Duplicate rows are preserved. ``component_id`` is
    null only if every id in the group is null. Other columns are ignored, and empty input produces
    an empty result.
    """
    grouped = _group(docs, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Ties on id are broken by text hash. Among exact duplicates, an arbitrary row is kept.
    """
    dedup_flags = (
        _group(docs, shingle_words, max_distance)
        .groupBy("doc")
        .agg(F.expr("any(doc = first_doc) AS stays"), F.count("*").alias("rows"))
        .where("NOT stays OR rows > 1")
    )
    flagged = join_doc_results(docs, materialize(dedup_flags))
    deduplicated = flagged.where("stays").dropDuplicates(["doc"])
    return flagged.where("stays IS NULL").unionByName(deduplicated).select("row.*")


def _group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        return [batch["doc_id"], batch["doc"], compute_simhashes(texts, shingle_words)]

    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, fingerprint bigint"
    hashed = materialize(
        map_texts(
            docs.select(doc_id(), doc_key(), as_utf8_bytes()), fingerprint_batch, schema
        )
    )
    # Deduplicate fingerprints first so that the similarity search processes each one only once.
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("component_id"), F.min("doc").alias("first_doc")
        )
    )
    components = connected_components(build_hamming_edges(distinct, max_distance))
    labelled = materialize(
        distinct.join(
            components.selectExpr("node AS fingerprint", "component"),
            "fingerprint",
            "left",
        )
    )
    connected = labelled.where("component IS NOT NULL")
    representatives = connected.groupBy("component").agg(
        F.min("component_id").alias("component_id"),
        F.min("first_doc").alias("first_doc"),
    )
    merged = lookup_join(
        connected.select("fingerprint", "component"), representatives, ["component"]
    )
    groups = merged.unionByName(labelled.where("component IS NULL")).drop("component")
    return lookup_join(hashed, groups, ["fingerprint"])
