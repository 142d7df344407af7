"""MinHash LSH banding (Broder, 1997), with exact Jaccard verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.forests import SpanningForest
from tetralens.llm.hashes import ODD_MULTIPLIER, mix64
from tetralens.llm.prefix_filter import split_buckets
from tetralens.operators.python_tasks import Batches, Columns, map_batches
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

MAX_HASHES = 48

# Large buckets are split into tiles of about this many elements. A task holds two tiles at a time.
TILE_ELEMENTS = 40_000
# Minimum size assumed for a set when tiling, since a task also holds a count for each pair of sets.
MIN_ELEMENTS = 50
# Each probe tile replicates its whole bucket. Above this many, try splitting the bucket first.
MAX_UNSPLIT_PROBE_TILES = 8

_COLUMN_BATCH_SIZE = 2**11


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in at least one band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float) -> "Banding":
        """Return the most selective banding within ``MAX_HASHES`` that meets ``recall`` at ``threshold``."""
        for rows in range(MAX_HASHES, 0, -1):
            for bands in range(1, MAX_HASHES // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of bucket keys for each non-empty set of hashes, given its offset in ``starts``."""
        hashes32 = (mix64(elements) >> np.uint64(32)).astype(np.uint32)
        seeds = mix64(
            np.arange(self.bands * self.rows, dtype=np.uint64) + ODD_MULTIPLIER
        )
        keys = np.tile(seeds[: self.bands], (len(starts), 1))
        for i, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            band = i % self.bands
            keys[:, band] = mix64(
                keys[:, band] ^ np.minimum.reduceat(hashes32 * multiplier, starts)
            )
        return keys.view(np.int64)


def find_candidate_buckets(items_df: DataFrame) -> DataFrame:
    """Return the buckets shared by two or more of the ``item, size, copies, buckets`` input rows.

    Each bucket has a ``pivot`` (the item with the most copies) and the number of ``tiles`` it needs.
    """
    # Encode (copies descending, item ascending) as one number so the aggregation needs no sort.
    rank = F.expr(
        "CAST(item AS decimal(38, 0)) - CAST(copies AS decimal(17, 0)) * 1e20BD"
    )
    return (
        items_df.select(
            "size", rank.alias("rank"), "item", F.explode("buckets").alias("bucket")
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.min_by("item", "rank").alias("pivot"),
            F.ceil(
                F.sum(F.greatest("size", F.lit(MIN_ELEMENTS))) / TILE_ELEMENTS
            ).alias("tiles"),
        )
        .where("members > 1")
    )


def build_verified_edges(
    members_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``a, b`` that connect the candidate pairs meeting the Jaccard ``threshold``.

    The edges form the same connected components as the full set of such pairs. ``members_df`` has
    the rows of ``find_candidate_buckets``, repeated for each ``item`` in the bucket, and ``sets_df``
    has each of those items' distinct ``elements``. Both must be materialized.

    Members are first compared with their pivot, which resolves a tight cluster of any size in linear
    time. Only those that don't match become probes (flagged as ``stray``). Probes are compared with
    every other member of their bucket or, if there are many probes, with the members that share one
    of their rarest elements (prefix filtering).
    """
    pairs_df = (
        members_df.where("item != pivot")
        .select("item", "pivot")
        .distinct()
        .join(sets_df, "item")
    )
    pivots_df = sets_df.selectExpr("item AS pivot", "elements AS others")
    jaccard_expr = "common / (size(elements) + size(others) - common)"
    compared_df = materialize(
        lookup_join(pairs_df, pivots_df, ["pivot"], keys_like=members_df)
        .withColumn("common", F.size(F.array_intersect("elements", "others")))
        .select("item", "pivot", (F.expr(jaccard_expr) >= threshold).alias("linked"))
    )
    probes_df = compared_df.where("NOT linked").selectExpr(
        "item", "pivot", "true AS stray"
    )
    candidates_df = materialize(
        members_df.where("members > 2").join(probes_df, ["item", "pivot"], "left")
    )
    tile_counts_df = materialize(_count_tiles(candidates_df))
    oversized_df = tile_counts_df.where(F.col("stray_tiles") > MAX_UNSPLIT_PROBE_TILES)
    if not oversized_df.isEmpty():
        candidates_df = materialize(
            split_buckets(candidates_df, oversized_df, sets_df, threshold)
        )
        tile_counts_df = materialize(_count_tiles(candidates_df))
    tiled_df = lookup_join(
        candidates_df.drop("tiles"), tile_counts_df, ["bucket"]
    ).join(sets_df, "item")
    pivot_edges_df = compared_df.where("linked").selectExpr("item AS a", "pivot AS b")
    return pivot_edges_df.union(materialize(_build_probe_edges(tiled_df, threshold)))


def _count_tiles(members_df: DataFrame) -> DataFrame:
    """Return ``tiles`` and ``stray_tiles`` (probe tiles) for each bucket with pairs left to compare."""
    counts_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("rows"),
        F.count_if("stray").alias("strays"),
        F.expr("max(tiles / members) AS share"),
    )
    return counts_df.where("rows > 1 AND strays > 0").selectExpr(
        "bucket", "ceil(rows * share) AS tiles", "ceil(strays * share) AS stray_tiles"
    )


def _build_probe_edges(members_df: DataFrame, threshold: float) -> DataFrame:
    """Build edges by sending each (probe tile, member tile) pair of a bucket to a task to compare."""

    def compute_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            edges = []
            for group in batch["members"]:
                items, probes, sets = group.values.flatten()
                elements = sets.flatten().to_numpy()
                sizes = sets.value_lengths().to_numpy()
                probes = np.flatnonzero(np.array(probes))
                forest = SpanningForest(len(items))
                forest.join(*_find_similar_pairs(elements, sizes, probes, threshold))
                edges.append(items.to_numpy()[np.array(forest.edges())])
            yield np.hstack(edges)

    probe_row_expr = "IF(stray, pmod(xxhash64(item, 1), stray_tiles), -1) AS own_row"
    tile_columns_expr = (
        "IF(row = own_row, sequence(0, tiles - 1), array(pmod(xxhash64(item), tiles)))"
    )
    replicated_df = members_df.selectExpr(
        "*", probe_row_expr, "explode(sequence(0, stray_tiles - 1)) AS row"
    )
    assigned_df = replicated_df.selectExpr(
        "*",
        f"explode({tile_columns_expr}) AS column",
        "struct(item, row = own_row, elements) AS member",
    )
    partition_keys = ("bucket", "row", "column")
    grouped_df = (
        assigned_df.repartition(*partition_keys)
        .groupBy(*partition_keys)
        .agg(F.collect_list("member").alias("members"))
    )
    return map_batches(grouped_df.select("members"), compute_edges, "a long, b long")


def _find_similar_pairs(
    elements: np.ndarray, sizes: np.ndarray, probes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find (probe, set) pairs that meet the Jaccard threshold by multiplying incidence matrices."""
    _, codes, frequencies = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = frequencies[codes] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        (np.cumsum(frequencies > 1) - 1)[codes[is_shared]], _COLUMN_BATCH_SIZE
    )
    intersection_sizes = np.zeros((len(probes), len(sizes)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sizes), columns[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], columns[in_batch]] = 1
        intersection_sizes += incidence[probes] @ incidence.T
    left, right = np.nonzero(
        intersection_sizes / (sizes[probes, None] + sizes - intersection_sizes)
        >= threshold
    )
    return probes[left], right
