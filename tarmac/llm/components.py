"""Connected components of a graph too large for one machine.

The graph is contracted by alternating two star operations until every node
points straight at the smallest node of its component.  A node's neighbours are
never gathered in one place: each step is an aggregate and an equi-join, which
adaptive execution may split when one node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sinks.storage import materialize


def _star(links: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node, at its least neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    to_neighbours = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return to_neighbours.unionByName(least.select("a", F.col("low").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the least of node and neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``edges`` (columns ``a, b``).

    ``component`` is the smallest node that can be reached.  Edges with a null
    end are ignored, loops and repeated edges change nothing, and no edges give
    an empty result.  Nodes may be of any type that can be ordered.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return (df.where("a <> b")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(spark, ordered(edges), "edges")
    before = state(edges)
    while before[0]:
        edges = materialize(spark, ordered(_star(ordered(_large_star(edges)))), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
