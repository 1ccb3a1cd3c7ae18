"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). Each step is an
aggregation and a salted join, so no single task receives all the neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from tallyvolt.llm.steps import CheckpointStore
from tallyvolt.operators.joins import skew_lookup_join


def connected_components(
    edges_df: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``root``.

    The edges (``node``, ``other``) are scanned several times and must be distinct, regardless of
    direction.
    """
    node, other = col("node"), col("other")
    while True:
        symmetric_edges_df = edges_df.union(edges_df.select(other, node))
        node_stats_df = symmetric_edges_df.groupBy("node").agg(
            least(F.min(other), node).alias("root"),
            count_if(other < node).alias("smaller"),
            count("*").alias("degree"),
        )
        # At convergence the graph is a star forest: a node with a smaller neighbour has degree 1.
        is_unconverged = (col("smaller") > 0) & (col("degree") > 1)
        node_stats_df, unconverged_count = checkpoints.keep_counted(
            node_stats_df, is_unconverged
        )
        roots_df = node_stats_df.select("node", "root")
        if not unconverged_count:
            return roots_df
        large_star_df = skew_lookup_join(
            symmetric_edges_df.filter(other > node), roots_df, "node"
        )
        edges_df = _small_star(
            checkpoints.keep(large_star_df.selectExpr("other AS node", "root AS other"))
        )
        edges_df = checkpoints.keep(edges_df)


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum.

    Each edge must point from the larger node to the smaller one.
    """
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("other").alias("least"))
    rewired_df = skew_lookup_join(edges_df, min_neighbour_df, "node").selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )
    return rewired_df.distinct()
