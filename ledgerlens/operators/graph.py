"""Connected components of a graph too large for one machine.

Edges always point from the larger vertex to a smaller one.  Each round hangs
all neighbours of a vertex on the smallest of them, first the larger
neighbours, then the smaller ones, until every component is a star around its
smallest vertex.  The number of rounds grows with the logarithm of a
component's length, and every round's edges are written to shared storage.

A component of any size costs one edge a vertex.  Minima are combined before
they are shuffled, and a vertex with very many neighbours only meets the one
row of its minimum in a join, which Spark splits over tasks where it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import reuse


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every vertex's larger neighbours move to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    moved = both.join(lowest, "a").filter(F.col("b") > F.col("a"))
    return moved.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every vertex and its smaller neighbours move to the smallest of those."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(lowest, "a").filter(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) where component is the smallest vertex of its component.

    ``edges`` are undirected; repeated edges and self-loops are harmless, and rows
    with a null end are left out.
    """
    ends = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).filter(F.col("s").isNotNull() & F.col("d").isNotNull())
    ends = reuse(ends.select(F.greatest("s", "d").alias("a"), F.least("s", "d").alias("b")).distinct())
    now, before = ends.filter(F.col("a") != F.col("b")), None
    while True:
        now = reuse(_hang_smaller(_hang_larger(now)))
        state = now.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b", "a").cast("long"))).first()
        if state == before:
            break
        before = state
    vertices = ends.select(F.col("a").alias("vertex")).unionByName(ends.select(F.col("b").alias("vertex"))).distinct()
    stars = now.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return vertices.join(stars, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add the number of vertices in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("vertex", "component", "size")
