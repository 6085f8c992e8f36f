"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with the longest path, and the edge list never grows. A node's neighbours are only
aggregated with ``min`` and joined back, so the edges of a high-degree node are never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.frames import explode_records
from shelftrace.operators.joins import join_lookup
from shelftrace.scratch import materialize_checkpoint


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_lookup(edges_df, min_neighbours_df, "low", how="left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges_df, _find_min_neighbours(edges_df), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        explode_records(
            [{"node": F.col("high"), "lower": 1}, {"node": F.col("low"), "lower": 0}]
        )
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("lower").alias("lower"), F.count("*").alias("degree")
    )
    return nodes_df.filter("lower = 1 AND degree > 1").isEmpty()


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each node with an edge, where ``root`` is the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges_df = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df = materialize_checkpoint(edges_df.filter("high != low").distinct())
    while not _has_converged(edges_df):
        edges_df = materialize_checkpoint(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")
