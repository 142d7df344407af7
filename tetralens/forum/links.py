"""Graph analysis of the links between questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.forum.schema import DUPLICATE_LINK
from tetralens.operators.graph import find_chain_roots, connected_components
from tetralens.operators.ranking import top_k_per_group


def duplicate_chain_roots(links_df: DataFrame) -> DataFrame:
    """Resolve each question marked as a duplicate to the original at the root of its chain.

    Only a question's latest duplicate link is used. The root and hops are null if the chain leads
    to a cycle.
    """
    duplicates_df = links_df.where(F.col("link_type_id") == DUPLICATE_LINK).where(
        "post_id != related_post_id"
    )
    latest_df = top_k_per_group(
        duplicates_df, ["post_id"], "creation_date", ["related_post_id"], 1, "place"
    )
    roots_df = find_chain_roots(
        latest_df.selectExpr("post_id AS node", "related_post_id AS target")
    )
    return roots_df.toDF("post_id", "points_to", "root_post_id", "hops")


def linked_post_groups(links_df: DataFrame) -> DataFrame:
    """Find connected components over all links, ignoring direction, keyed by minimum post ID."""
    components_df = connected_components(
        links_df.selectExpr("post_id AS a", "related_post_id AS b")
    )
    return components_df.toDF("post_id", "group_id", "group_size")
