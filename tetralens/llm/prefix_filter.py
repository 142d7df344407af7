"""Split oversized LSH buckets with prefix filtering, without losing any similar pair.

Templated texts produce millions of collisions, but few of them meet the similarity threshold. With
each set's elements sorted rarest first, two similar sets must share an element in their prefixes,
or their overlap would be too small (Xiao, Wang, Lin and Yu, 2008). The prefix of a templated text
consists of its unique content rather than the shared boilerplate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

# Prevents floating-point rounding from dropping pairs that are exactly at the threshold.
_EPSILON = 1e-6


def split_buckets(
    members: DataFrame, buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split ``buckets`` into sub-buckets in the materialized ``bucket, item, stray`` rows.

    ``stray`` marks the probes: members to compare against all others in their bucket. Any pair
    those comparisons would find at ``threshold`` is still found after splitting. A bucket is split
    only if that reduces the number of comparisons. ``sets`` holds each item's distinct
    ``elements``. Additional columns in ``members`` are passed through.
    """
    selected_members = materialize(
        lookup_join(members, buckets.select("bucket"), ["bucket"])
    )
    prefixes = _build_prefixes(
        materialize(sets.join(selected_members, "item", "semi")), threshold
    )
    sub_buckets = materialize(_select_probes(selected_members.join(prefixes, "item")))
    num_comparisons = F.expr("double(count_if(stray)) * (count(*) - 1)")
    cost_before = selected_members.groupBy("bucket").agg(
        num_comparisons.alias("before")
    )
    sub_bucket_costs = sub_buckets.groupBy("bucket", "part").agg(
        num_comparisons.alias("after")
    )
    cost_after = sub_bucket_costs.groupBy("bucket").agg(F.sum("after").alias("after"))
    buckets_to_split = cost_before.join(cost_after, "bucket", "left").where(
        "zeroifnull(after) < before"
    )
    split_flags = materialize(buckets_to_split.selectExpr("bucket", "true AS split"))
    unchanged_df = lookup_join(members, split_flags, ["bucket"], "left").where(
        "split IS NULL"
    )
    rebucketed_df = lookup_join(sub_buckets, split_flags, ["bucket"]).withColumn(
        "bucket", F.col("part")
    )
    return unchanged_df.select(members.columns).union(
        rebucketed_df.select(members.columns)
    )


def _build_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``item, size, element, reach`` for each element in a set's prefix.

    A prefix element is one that could be the rarest element shared by a similar pair. ``reach`` is
    the maximum size of the other set in such a pair.
    """
    elements = sets.selectExpr(
        "item", "size(elements) AS size", "explode(elements) AS element"
    )
    shared_elements = (
        elements.groupBy("element")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    max_overlap = F.expr(
        "row_number() OVER (PARTITION BY item ORDER BY holders DESC, element)"
    )
    max_match_size = F.floor(
        F.col("most_overlap") * (1 + 1 / threshold) - F.col("size") + _EPSILON
    )
    return (
        lookup_join(elements, materialize(shared_elements), ["element"])
        .withColumn("most_overlap", max_overlap)
        .where(F.col("most_overlap") + _EPSILON >= threshold * F.col("size"))
        .select("item", "size", "element", max_match_size.alias("reach"))
    )


def _select_probes(prefixes: DataFrame) -> DataFrame:
    """Assign sub-buckets and flag the members that act as probes in each.

    A probe that can only match smaller sets delegates its comparisons to them, as they are few.
    """
    sub_buckets = materialize(
        prefixes.withColumn("part", F.xxhash64("bucket", "element")).drop("element")
    )
    delegating_probes = sub_buckets.where("stray AND reach < size")
    max_match_sizes = delegating_probes.groupBy("part").agg(
        F.max("reach").alias("sought_size")
    )
    is_probe = F.expr("reach >= size AND (stray OR size <= sought_size)")
    return lookup_join(sub_buckets, max_match_sizes, ["part"], "left").withColumn(
        "stray", is_probe
    )
