"""Connected components of graphs that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.settings import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); a component is named by its least node.

    Alternates large-star and small-star steps until every component is a star
    around its least node, so rounds grow with the logarithm of a component's
    size and no component is ever gathered in one task.  Edges with a null end
    and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    up = _downward(edges).checkpoint()
    while not _all_stars(up):
        up = _small_star(_large_star(up)).checkpoint()
    hubs = up.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return up.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)


def _downward(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _all_stars(up: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = up.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        up.select("b", F.lit(0), F.lit(1))
    )
    tangled = ends.groupBy("node").agg(F.sum("down").alias("down"), F.sum("up").alias("up"))
    return tangled.where("down > 1 or (down = 1 and up > 0)").isEmpty()


def _large_star(up: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its least neighbour (or itself)."""
    both = up.unionAll(up.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return _downward(
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    )


def _small_star(up: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    least = up.groupBy("a").agg(F.min("b").alias("least"))
    others = up.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(others.unionAll(least.select("a", "least")))
