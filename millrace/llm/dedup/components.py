"""Connected components using small-star steps (Kiveris et al., 2014) and pointer jumping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import salted_join
from millrace.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given edges from ``node`` to a smaller ``parent``.

    The root is the smallest node in the component and has no output row. Each node should have
    few parents, as is the case when each task emits a spanning forest. It may have any number of
    children, as they are never collected. The iteration count is logarithmic in the longest path.
    """
    edges = materialize(edges.select("node", "parent", F.lit(True).alias("moved")))
    while not edges.filter("moved").isEmpty():
        edges = materialize(_compress_paths(edges))
    return edges.drop("moved")


def relabel_nodes(
    df: DataFrame,
    components: DataFrame,
    column: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with the smallest node in its component.

    If ``column`` is skewed, pass a materialized table with the same hot keys as ``skewed_like``.
    """
    root_lookup = components.select(F.col("node").alias(column), "parent")
    if skewed_like is None:
        joined = df.join(root_lookup, column, "left")
    else:
        joined = salted_join(df, root_lookup, [column], "left", skewed_like)
    return joined.withColumn(column, F.coalesce("parent", column)).drop("parent")


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Point each node and its other parents to its smallest parent, or to that node's parent."""
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    with_min = edges.select("node", "parent", min_parent.alias("lowest")).distinct()
    grandparents = with_min.filter("parent = lowest").selectExpr(
        "node AS lowest", "lowest AS above"
    )
    parents = edges.select(F.col("parent").alias("lowest"))
    return salted_join(
        with_min, grandparents, ["lowest"], "left", keys_from=parents
    ).select(
        F.coalesce(F.nullif("parent", "lowest"), "node").alias("node"),
        F.coalesce("above", "lowest").alias("parent"),
        F.expr("parent != lowest OR above IS NOT NULL").alias("moved"),
    )
