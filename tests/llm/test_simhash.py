from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    connected_components,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    windows,
    words_of,
)
from tests.support import assert_rows
from tetralens.llm import vantage_trees
from tetralens.llm.queries import simhash_groups
from tetralens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tetralens.operators.frames import create_literal_df


def reference_fingerprint(text):
    words = words_of(text, lower=True)
    shingles = windows(words, min(len(words), 4)) if words else []
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 2**bit) > len(hashes)
    )


def reference_components(points, max_distance):
    edges = (
        (i, j)
        for i, point in enumerate(points)
        for j in np.flatnonzero(
            np.bitwise_count(points[:i] ^ point) <= max_distance
        ).tolist()
    )
    return list(connected_components(range(len(points)), edges).values())


def spark_components(spark, points):
    point_index = {point: i for i, point in enumerate(points.view(np.int64).tolist())}
    df = create_literal_df(
        spark, [(point,) for point in point_index], "fingerprint bigint"
    )
    edges = [
        (point_index[a], point_index[b])
        for a, b in vantage_trees.build_hamming_edges(df, 4).collect()
    ]
    return list(connected_components(range(len(points)), edges).values())


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_components(np.array(fingerprints, np.uint64), 4)
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, fingerprint, min(ids_by_label[label], default=None))
        for (doc_id, _), fingerprint, label in zip(
            rows, fingerprints, labels, strict=True
        )
    ]


def make_scattered_points(distance):
    """Generate random points, neighbors at or just beyond the Hamming distance, and a dense cluster."""
    rng = np.random.default_rng(distance)

    def random_bitmask(count, bits=64):
        return np.uint64(
            sum(2 ** int(bit) for bit in rng.choice(bits, count, replace=False))
        )

    points = rng.integers(2**64, size=3_000, dtype=np.uint64)
    neighbors = [
        point ^ random_bitmask(distance + i % 2) for i, point in enumerate(points)
    ]
    cluster = [points[0] ^ random_bitmask(8, np.arange(0, 64, 2)) for _ in range(1_500)]
    return np.unique(np.array([*points, *neighbors, *cluster], np.uint64))


@pytest.mark.parametrize(
    ("distance", "trees"), [(0, 3), (1, 3), (4, 1), (4, 2), (4, 3), (7, 4)]
)
def test_pruning_preserves_components(distance, trees):
    points = make_scattered_points(distance)
    edges = []
    for projections in vantage_trees.build_tree_projections(distance, trees):
        edges += np.transpose(
            vantage_trees.link_points(points, projections, distance).edges()
        ).tolist()
    actual = connected_components(range(len(points)), edges)
    assert list(actual.values()) == reference_components(points, distance)


def test_shards_overlap_and_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "MAX_SHARD_POINTS", 200)
    points = make_scattered_points(4)
    shard_tree = vantage_trees.ShardTree(
        points[::5], vantage_trees.build_tree_projections(4, 3)[0], 40
    )
    shards = np.concatenate([shard_ids for shard_ids, _, _ in shard_tree.deal(points)])
    assert len(np.unique(shards)) > 40 and len(points) < len(shards) < 8 * len(points)
    assert spark_components(spark, points) == reference_components(points, 4)


def make_dense_cluster():
    """Generate points that vary in only 12 bits, plus outliers at or just beyond the threshold."""
    rng = np.random.default_rng(0)
    bits = np.zeros((4_000, 64), bool)
    bits[:, 0:60:5] = rng.random((4_000, 12)) < 0.5
    for i, row in enumerate(bits[:30]):
        row[rng.choice(np.arange(1, 64, 5), 4 + i % 2, replace=False)] = True
    return np.unique(np.packbits(bits, axis=1, bitorder="little").view(np.uint64))


def test_unsplittable_cluster_uses_small_partitions_covering_all_pairs(monkeypatch):
    monkeypatch.setattr(vantage_trees, "_WORTHWHILE", 0)
    points = make_dense_cluster()
    partitions = defaultdict(list)
    shard_tree = vantage_trees.ShardTree(
        points[::5], vantage_trees.build_tree_projections(4, 3)[0], 40
    )
    for _, partition_ids, assigned_points in shard_tree.deal(points):
        for partition_id, index in zip(
            partition_ids, np.searchsorted(points, assigned_points), strict=True
        ):
            partitions[partition_id].append(index)
    colocated = np.zeros((len(points), len(points)), bool)
    for indices in partitions.values():
        colocated[np.ix_(indices, indices)] = True
    assert (
        colocated.all() and max(map(len, partitions.values())) < 500 < len(points) / 4
    )


def test_sharding_dense_cluster_preserves_components(spark, monkeypatch):
    points = make_dense_cluster()
    expected = reference_components(points, 4)
    assert len(set(expected)) > 1
    monkeypatch.setattr(vantage_trees, "MAX_SHARD_POINTS", 200)
    assert spark_components(spark, points) == expected
    monkeypatch.setattr(vantage_trees, "_WORTHWHILE", 0)
    assert spark_components(spark, points) == expected


@pytest.mark.parametrize("points", [make_dense_cluster(), make_scattered_points(4)])
def test_leaf_search_is_exact_for_any_leaf_size(points, monkeypatch):
    monkeypatch.setattr(vantage_trees, "_WORTHWHILE", 0)
    forest = vantage_trees.link_points(
        points, vantage_trees.build_tree_projections(4, 1)[0], 4
    )
    actual = connected_components(
        range(len(points)), np.transpose(forest.edges()).tolist()
    )
    assert list(actual.values()) == reference_components(points, 4)


def make_edit_chain(length):
    texts = [generate_text("chain", 800)]
    while len(texts) < length:
        texts.append(replace_random_words(texts[-1], len(texts), 1))
    return texts


ROWS = [
    *enumerate(make_edit_chain(40)),
    *[(n, generate_text(n, 60)) for n in range(100, 200)],
    *[
        (n, generate_text("hot", 60).upper() if n % 2 else generate_text("hot", 60))
        for n in range(200, 400)
    ],
    (None, generate_text("hot", 60)),
    *edge_case_rows(),
]


@pytest.mark.usefixtures("large_scale")
def test_groups_match_brute_force_reference(spark):
    actual = find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert_rows(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        reference_groups(ROWS),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    canonical_rows = {row for row in reference_groups(ROWS) if row[0] == row[2]}
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(deduped_df.select("doc_id"), [row[:1] for row in canonical_rows])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_match_reference_on_documents_table(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(rows)
    ]
    assert_rows(simhash_groups(spark, data_dir), expected)
