"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.skew import join_lookup
from wattloom.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` is an edge list with two non-null node columns. The iteration count is logarithmic
    in component size, and each iteration is materialized to shared storage. Node degree is not
    limited: neighbours are only aggregated to their minimum, and hot keys are not shuffled.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter("node != root").distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = materialize(_large_star(edges_df).distinct())
        edges_df = materialize(_small_star(edges_df).distinct())
    return edges_df


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    nodes_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees_df = nodes_df.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees_df.filter("has_root AND n > 1").isEmpty()


def _with_min_neighbour(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``, the ``join_key`` endpoint's minimum neighbour, or null if none is smaller."""
    min_df = edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    return join_lookup(edges_df, min_df, [join_key], "left", size=edges_df.count())


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_min_neighbour(edges_df, "root")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _with_min_neighbour(edges_df, "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
