"""Traversal of hierarchies stored as adjacency lists (rows with a parent ID)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize


def find_descendants(
    nodes: DataFrame, node_id: str, parent_id: str, is_root: Column
) -> DataFrame:
    """Return ``root_id``, ``node_id`` and ``depth`` for each root (depth 0) and its descendants.

    IDs must be unique. Depth is unlimited, and cycles produce no duplicates. Pointer jumping
    doubles the reach on each iteration, so a chain of a million nodes takes only twenty iterations.
    """
    # Each edge points ``depth`` levels up from a node, to a root or to the ancestor at ``reach``.
    node = F.col(node_id).alias("node")
    root_edges = nodes.filter(is_root).select(
        node, F.col(node_id), F.lit(True), F.lit(0)
    )
    child_nodes = nodes.filter(F.col(parent_id) != F.col(node_id))
    parent_edges = child_nodes.select(node, F.col(parent_id), F.lit(False), F.lit(1))
    edges = materialize(
        root_edges.union(parent_edges).toDF("node", "target", "to_root", "depth")
    )

    reach = 1
    while not edges.filter(F.col("to_root") & (F.col("depth") == reach - 1)).isEmpty():
        edges = materialize(_double_reach(edges, reach))
        reach *= 2
    return edges.filter("to_root").select(
        F.col("target").alias("root_id"), F.col("node").alias(node_id), "depth"
    )


def _double_reach(edges: DataFrame, reach: int) -> DataFrame:
    ancestor_edges = edges.filter("NOT to_root").select(
        "node", F.col("target").alias("via")
    )
    extended_edges = ancestor_edges.join(
        edges.withColumnRenamed("node", "via"), "via"
    ).select("node", "target", "to_root", (F.col("depth") + reach).alias("depth"))
    all_edges = edges.filter("to_root").unionByName(extended_edges)
    return all_edges.groupBy("node", "target", "to_root").agg(
        F.min("depth").alias("depth")
    )
