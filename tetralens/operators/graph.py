"""Iterative graph algorithms that need a number of iterations logarithmic in the graph's depth.

Each iteration is checkpointed to shared storage and released once superseded, so losing an executor
costs at most the current iteration. High-degree nodes are the hot keys in these joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.operators.frames import union_all
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize, release


def find_chain_roots(pointers_df: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` pointers, one per node, to a root that has no outgoing pointer.

    Returns ``node, target, root, hops``; the last two are null for a path that ends in a cycle.
    Uses pointer jumping: each iteration extends a path with the path of the node it has reached,
    doubling its length. Once an iteration resolves no new paths, all remaining ones end in cycles.
    """
    paths_df = materialize(
        pointers_df.selectExpr(
            "node", "target", "target AS reached", "1L AS hops", "false AS arrived"
        )
    )
    resolved_dfs, checkpoints = [], [paths_df]
    while True:
        jumps_df = paths_df.selectExpr(
            "node AS reached", "struct(reached, hops, arrived) AS onward"
        )
        extended_df = lookup_join(
            paths_df.where("NOT arrived"), jumps_df, ["reached"], "left"
        ).selectExpr(
            "node",
            "target",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.arrived, true) AS arrived",
        )
        latest_df = materialize(extended_df)
        paths_df = union_all([latest_df, *resolved_dfs])
        checkpoints.append(latest_df)
        resolved_dfs.append(latest_df.where("arrived"))
        if resolved_dfs[-1].isEmpty():
            break
    root_exprs = (
        "IF(arrived, reached, NULL) AS root",
        "IF(arrived, hops, NULL) AS hops",
    )
    roots_df = materialize(paths_df.selectExpr("node", "target", *root_exprs))
    release(*checkpoints)
    return roots_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the components of undirected ``(a, b)`` edges, ignoring self-loops and null endpoints.

    Returns ``node, component, component_size``, where ``component`` is the smallest node ID in it.

    Each iteration merges every node into the node with the lowest hash within two hops, and drops
    fully contracted components. Hashing avoids slow convergence when IDs increase along a chain. See
    Łącki, Mirrokni and Włodarczyk (2018), "Connected components at scale via local contractions".
    """
    remaining_df = materialize(_normalize_edges(edges_df))
    leader_dfs = []
    while not leader_dfs or not remaining_df.isEmpty():
        leader_dfs.append(materialize(_choose_leaders(remaining_df)))
        previous_df = remaining_df
        remaining_df = materialize(_contract_edges(remaining_df, leader_dfs[-1]))
        release(previous_df)
    membership_df = leader_dfs[-1]
    for leaders_df in reversed(leader_dfs[:-1]):
        membership_df = _follow_leaders(leaders_df, membership_df)
    membership_df = materialize(membership_df)
    release(remaining_df, *leader_dfs)
    components_df = membership_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(membership_df, components_df, ["leader"]).drop("leader")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges_df: DataFrame) -> DataFrame:
    min_hash_leader = F.expr("min_by(leader, xxhash64(leader)) AS leader")
    directed_edges_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_leaders_df = (
        directed_edges_df.selectExpr(
            "node", "IF(xxhash64(node) < xxhash64(neighbour), node, neighbour) leader"
        )
        .groupBy("node")
        .agg(min_hash_leader)
    )
    candidates_df = lookup_join(directed_edges_df, one_hop_leaders_df, ["node"])
    return candidates_df.groupBy(F.col("neighbour").alias("node")).agg(min_hash_leader)


def _follow_leaders(leaders_df: DataFrame, next_leaders_df: DataFrame) -> DataFrame:
    lookup_df = next_leaders_df.selectExpr("node AS leader", "leader AS onward")
    joined_df = lookup_join(leaders_df, lookup_df, ["leader"], "left")
    return joined_df.selectExpr("node", "coalesce(onward, leader) AS leader")


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    joined_df = edges_df
    for endpoint in ("a", "b"):
        lookup_df = leaders_df.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        joined_df = lookup_join(joined_df, lookup_df, [endpoint], keys_like=edges_df)
    return _normalize_edges(joined_df.selectExpr("leader_a AS a", "leader_b AS b"))
