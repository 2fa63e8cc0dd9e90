"""The route network: least number of flown routes between airports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import code_present
from tarmac.sinks.storage import materialize


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed edges (origin, dest), both codes present and different."""
    used = flights.where(code_present("origin") & code_present("dest")
                         & (F.col("origin") != F.col("dest")))
    return used.select("origin", "dest").distinct()


def min_hops(flights: DataFrame) -> DataFrame:
    """All-pairs least hop counts by breadth-first expansion with joins.

    Round k joins the pairs first reached in round k - 1 (the frontier) with
    the edge list and keeps the pairs not reached before (an anti-join).  The
    edge list and every frontier are written to the shared checkpoint folder,
    so each round starts from stored rows instead of a growing lineage, and
    a lost executor only repeats its own round; the pairs reached so far are
    the union of those stored frontiers.  The loop ends when a round
    reaches nothing new; the number of rounds is the network's diameter.
    Output: (origin, dest, hops) for every reachable ordered pair.
    """
    spark = flights.sparkSession
    edges = materialize(spark, route_edges(flights), "route-edges")
    frontier = edges.select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
    frontier = materialize(spark, frontier, "hops-1")
    levels = [frontier.withColumn("hops", F.lit(1))]
    reached = frontier
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(edges, frontier.dst == edges.origin)
                .select("src", F.col("dest").alias("dst"))
                .where(F.col("src") != F.col("dst")).distinct())
        new = step.join(reached, ["src", "dst"], "left_anti")
        new = materialize(spark, new, f"hops-{hops}")
        if new.isEmpty():
            break
        levels.append(new.withColumn("hops", F.lit(hops)))
        reached = reached.unionByName(new)
        frontier = new
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select(F.col("src").alias("origin"), F.col("dst").alias("dest"),
                      F.col("hops").cast("int").alias("hops"))
