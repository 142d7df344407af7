"""Hamming-distance similarity search over 64-bit fingerprints, using vantage-point trees.

Each node routes a fingerprint to its inner or outer child by distance from a vantage point
(Yianilos, 1993). By the triangle inequality, that distance differs by at most ``r`` for two
fingerprints within ``r`` of each other. The children therefore overlap by ``r``, so every close
pair shares at least one child and all cross-child comparisons can be pruned.

Distances between full fingerprints concentrate around 32, so an overlap of 4 would replicate over a
third of the points at every level. However, Hamming distance is additive over bit slices: a pair
within 4 is within 1 on the first or second of three slices, or equal on the third. One tree is
built per slice, and its nodes use that slice wherever it splits better than the full fingerprint.

The top levels of each tree are built from a sample and partition the fingerprints into shards. Each
task then splits its shard into small leaves. Sampling affects only load balance, never the result.

A large cluster of near-duplicates may be too dense to split. Its shard is hash-partitioned into
tiles that are processed in pairs, and a point is no longer compared with its cluster once it has
been connected to it.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import collect_arrays
from tetralens.llm.forests import SpanningForest
from tetralens.llm.hashes import mix64
from tetralens.operators.python_tasks import Batches, Columns, map_batches

LEAF_POINTS = 256
MIN_SHARD_POINTS, MAX_SHARD_POINTS = 2**13, 2**20
SAMPLE_POINTS_PER_SHARD = 64
MAX_SAMPLE_POINTS = 2**21

# Maximum fraction of a node's pairs a split may retain, and vantage points tried per projection.
_WORTHWHILE, _TRIES = 0.99, 8
_COMPARISON_BATCH_SIZE = 2**20


class BitProjection(NamedTuple):
    """A bit mask and a tree's search radius (maximum Hamming distance) on the masked bits."""

    mask: int
    radius: int


class VantageSplit(NamedTuple):
    """Split by distance ``d`` to the vantage point: ``d <= inner_max`` and ``d >= outer_min``."""

    vantage: int
    mask: int
    inner_max: int
    outer_min: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the inner and outer children. Fields may also be per-point arrays."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.inner_max, distances >= self.outer_min


class ShardTree:
    """The top levels of a vantage-point tree, stored as flat arrays. Each leaf is a shard."""

    def __init__(
        self, sample: np.ndarray, views: Sequence[BitProjection], leaf_points: int
    ) -> None:
        splits = []
        children = []
        sizes = []
        queue = [sample]
        for node_id, points in enumerate(queue):
            split = _choose_split(points, views) if len(points) > leaf_points else None
            splits.append(split or VantageSplit(0, 0, 0, 0))
            children.append(len(queue) if split else 0)
            sizes.append(max(len(points), 1))
            queue.extend(
                points[side] for side in (split.sides(points) if split else ())
            )
            queue[node_id] = None
        self._splits = np.array(splits, np.uint64)
        self._inner_children = np.array(children)
        self._tiles = np.ceil(np.array(sizes) / leaf_points).astype(np.int64)

    def deal(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route points to the leaves level by level, yielding shard ids, part ids and points."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self._inner_children[nodes] == 0
            yield from self._into_parts(nodes[is_leaf], points[is_leaf])
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner, outer = VantageSplit(*self._splits[nodes].T).sides(points)
            children = self._inner_children[nodes]
            nodes = np.concatenate([children[inner], children[outer] + 1])
            points = np.concatenate([points[inner], points[outer]])

    def _into_parts(
        self, shards: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Assign points to parts, one per pair of tiles. A normal-sized shard is a single part."""
        num_tiles = self._tiles[shards]
        tile_ids = mix64(points).view(np.int64) % num_tiles
        step = 1
        while len(points):
            paired_ids = (tile_ids + step) % num_tiles
            yield shards, np.minimum(tile_ids, paired_ids) * num_tiles + np.maximum(
                tile_ids, paired_ids
            ), points
            step += 1
            active = step < num_tiles
            shards = shards[active]
            points = points[active]
            num_tiles = num_tiles[active]
            tile_ids = tile_ids[active]


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, trees: int = 3
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct bigint ``fingerprint`` values. The
    search is exact, but each shard emits only a spanning forest, so dense clusters yield few edges.
    """
    views = build_tree_projections(max_distance, trees)
    shard_trees = fingerprints.sparkSession.sparkContext.broadcast(
        _build_shard_trees(fingerprints, views)
    )

    def assign_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for tree_id, tree in enumerate(shard_trees.value):
                for shards, parts, points in tree.deal(
                    batch[0].to_numpy().view(np.uint64)
                ):
                    yield np.full(len(shards), tree_id), shards, parts, points.view(
                        np.int64
                    )

    def search_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for tree_id, shard in zip(
                batch["tree"].to_pylist(), batch["points"], strict=True
            ):
                points = np.sort(shard.values.to_numpy())
                forest = link_points(
                    points.view(np.uint64), views[tree_id], max_distance
                )
                yield [points[endpoints] for endpoints in forest.edges()]

    schema = "tree int, shard int, part long, point long"
    keys = ("tree", "shard", "part")
    sharded = map_batches(fingerprints.select("fingerprint"), assign_shards, schema)
    grouped = (
        sharded.repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list("point").alias("points"))
    )
    return map_batches(grouped, search_shards, "a long, b long")


def build_tree_projections(
    max_distance: int, trees: int
) -> list[tuple[BitProjection, BitProjection]]:
    """Return two projections per tree: its bit slice and the full fingerprint.

    The sum of ``radius + 1`` over all slices exceeds ``max_distance``, so by the pigeonhole
    principle every close pair is within the radius of at least one slice.
    """
    budgets = np.array_split(np.arange(max_distance + 1), min(trees, max_distance + 1))
    weights = np.cumsum([0, *[len(budget) + 1 for budget in budgets]])
    bounds = (64 * weights // weights[-1]).tolist()
    return [
        (
            BitProjection(2**end - 2**start, len(budget) - 1),
            BitProjection(2**64 - 1, max_distance),
        )
        for budget, start, end in zip(budgets, bounds[:-1], bounds[1:], strict=True)
    ]


def link_points(
    points: np.ndarray, views: Sequence[BitProjection], max_distance: int
) -> SpanningForest:
    """Partition the points with a vantage-point tree and union the close pairs in each leaf."""
    forest = SpanningForest(len(points))
    stack = [np.arange(len(points))]
    while stack:
        members = stack.pop()
        if len(members) < 2:
            continue
        # A majority root, if any, is the median. Skip pairs within it: they are already connected.
        roots = forest.roots(members)
        middle = len(members) // 2
        queries = members[roots != np.partition(roots, middle)[middle]]
        if len(queries) <= LEAF_POINTS:
            edges = _find_close_pairs(points, queries, members, max_distance)
        elif split := _choose_split(points[members], views):
            stack.extend(members[side] for side in split.sides(points[members]))
            continue
        else:
            edges = _flood_fill(points, members, max_distance)
        for left, right in edges:
            forest.join(left, right)
    return forest


def _find_close_pairs(
    points: np.ndarray, queries: np.ndarray, members: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the close pairs between ``queries`` and all members of a leaf, by brute force."""
    step = max(1, _COMPARISON_BATCH_SIZE // len(members))
    member_points = points[members]
    for start in range(0, len(queries), step):
        block = queries[start : start + step]
        is_close = np.bitwise_count(points[block, None] ^ member_points) <= max_distance
        left, right = np.divmod(np.flatnonzero(is_close), len(members))
        yield block[left], members[right]


def _flood_fill(
    points: np.ndarray, members: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse each component breadth-first, comparing the frontier only with unvisited points."""
    unvisited = members
    while len(unvisited) > 1:
        source = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            step = max(1, _COMPARISON_BATCH_SIZE // len(unvisited))
            distances = np.bitwise_count(
                points[frontier[:step], None] ^ points[unvisited]
            )
            is_close = distances.min(axis=0) <= max_distance
            neighbors = unvisited[is_close]
            unvisited = unvisited[~is_close]
            frontier = np.concatenate([frontier[step:], neighbors])
            yield np.full(len(neighbors), source), neighbors


def _build_shard_trees(
    fingerprints: DataFrame, views: list[tuple[BitProjection, BitProjection]]
) -> list[ShardTree]:
    count = max(fingerprints.count(), 1)
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_points = min(max(count // num_partitions, MIN_SHARD_POINTS), MAX_SHARD_POINTS)
    fraction = min(
        SAMPLE_POINTS_PER_SHARD / shard_points, MAX_SAMPLE_POINTS / count, 1.0
    )
    (sample,) = collect_arrays(
        fingerprints.select("fingerprint").sample(fraction, seed=0)
    )
    leaf_points = max(2, round(shard_points * fraction))
    return [
        ShardTree(np.sort(sample.view(np.uint64)), tree_views, leaf_points)
        for tree_views in views
    ]


def _choose_split(
    points: np.ndarray, views: Sequence[BitProjection]
) -> VantageSplit | None:
    """Return the first split that prunes enough pairs, or None if the points are too dense."""
    rng = np.random.default_rng(len(points))
    for mask, radius in views:
        for vantage in points[rng.integers(len(points), size=_TRIES)]:
            distances = np.bitwise_count((points ^ vantage) & np.uint64(mask))
            cdf = np.cumsum(np.bincount(distances, minlength=65 + radius)) / len(points)
            inner, outer = cdf[radius:], 1 - cdf[:65]
            cutoff = int(np.argmin(np.maximum(inner, outer)))
            max_fraction = max(inner[cutoff], outer[cutoff])
            pair_fraction = inner[cutoff] ** 2 + outer[cutoff] ** 2
            if max_fraction <= 0.9 and pair_fraction <= _WORTHWHILE:
                return VantageSplit(int(vantage), mask, cutoff + radius, cutoff + 1)
    return None
