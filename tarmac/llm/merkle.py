"""A manifest that proves for every row that it belongs to a data set.

Rows are the leaves of a hash tree: up to ``FAN`` neighbours are hashed together,
then their hashes, until one hash is left for each group of rows and finally one
for all.  A row's proof consists of the hashes beside its way to the root.

Proofs are found by pointer jumping.  Each node knows an ancestor, at first its
parent, and the segment of hashes beside the way to it.  Joining the nodes with
themselves on that ancestor doubles the distance and chains the segments, so a tree
of height h needs log2(h) joins.  Leaves make the last jump only: there are many
times more of them than other nodes, and all neighbours share their parent's way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sinks.storage import materialize

FAN = 16
SEGMENT = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each with its length, so that no two rows read alike."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def numbered(spark: SparkSession, rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the order of the columns, from 0.

    The rows are range-partitioned, so no value, however frequent, meets in one
    task; only the partitions' sizes are summed up in one place.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(spark, rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start"))  # one row per partition
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), part == F.col("_part")).select(
        *rows.columns, (F.col("_start") + local).alias("place"))


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _beside(hashes: Column, i: Column) -> Column:
    """The hashes before and after the one at ``i``."""
    return F.struct(_joined(F.slice(hashes, 1, i)).alias("before"),
                    _joined(F.slice(hashes, i + 2, FAN)).alias("after"))


def _grow(spark: SparkSession, nodes: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame]]:
    """Hash nodes (``tree, place, size, id, hash``) together until each tree has one left.

    Returns the last nodes and, for each level, links ``id, up, path`` to the parents.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    ended, links = [nodes.where("size = 1")], []
    while largest > 1:
        below = F.array_sort(F.collect_list(F.struct("place", "id", "hash")))
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("place")).agg(
            F.ceil(F.max("size") / FAN).alias("size"), below.alias("below"))
        runs = materialize(spark, runs.select(
            "*", F.concat_ws("/", F.lit(f"{name}{len(links)}"), "tree", "place").alias("id"),
            F.sha2(_joined(F.col("below.hash")), 256).alias("hash")), "tree-level")
        links.append(runs.select(F.col("id").alias("up"), F.col("below.hash").alias("hashes"), F.posexplode("below"))
                     .select("col.id", "up", F.array(_beside(F.col("hashes"), F.col("pos"))).alias("path")))
        nodes = runs.select("tree", "place", "size", "id", "hash")
        ended.append(nodes.where("size = 1"))
        largest = -(-largest // FAN)
    return reduce(DataFrame.unionByName, ended), links


def _jump(spark: SparkSession, links: list[DataFrame]) -> DataFrame:
    """For every node below the root its ``id`` and whole ``path`` to the root."""
    nodes = materialize(spark, reduce(DataFrame.unionByName, links), "jumps")
    reached = 1
    while reached < len(links):
        above = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        # Nodes whose ancestor has none of its own have reached the root.
        nodes = materialize(spark, nodes.join(above, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"),
            F.concat("path", F.coalesce("more", F.array().cast(SEGMENT))).alias("path")), "jumps")
        reached *= 2
    return nodes.select("id", "path")


def manifest(spark: SparkSession, rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds each row's digest.  The rows of each ``group`` form a tree in
    the ``order`` of a column, and the groups' roots, in the order of ``group``
    (null first), form the tree above.  Rows that tie are taken in the order of
    their digests, so that equal tables have equal roots.  A row on its own in its
    group is its ``subroot``.  ``proof`` lists, from leaf to root, the hashes
    before and after the row's own on each level.  No rows give no rows.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    leaves = numbered(spark, rows.select(F.col(group).alias("group"), F.col(order).alias("order"),
                                         F.col(leaf).alias("leaf"), kept), "group", "order", "leaf")
    groups = numbered(spark, leaves.groupBy("group").agg(
        F.min("place").alias("start"), F.count("*").alias("size")), "start").withColumnRenamed("place", "tree")
    n_groups = groups.count()
    placed = leaves.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    members = F.array_sort(F.collect_list(F.struct((F.col("place") - F.col("start")).alias("place"), "leaf", "row")))
    runs = placed.groupBy("tree", F.floor((F.col("place") - F.col("start")) / FAN).alias("place")).agg(
        F.max("size").alias("leaves"), members.alias("members"))
    runs = materialize(spark, runs.select(
        "tree", "place", "members", "leaves", F.ceil(F.col("leaves") / FAN).alias("size"),
        F.concat_ws("/", F.lit("rows"), "tree", "place").alias("id"),
        F.when(F.col("leaves") == 1, F.col("members")[0]["leaf"])
        .otherwise(F.sha2(_joined(F.col("members.leaf")), 256)).alias("hash")), "tree-rows")

    subroots, links = _grow(spark, runs.select("tree", "place", "size", "id", "hash"), "group")
    subroots = materialize(spark, subroots.select("tree", "id", "hash"), "subroots")
    top, top_links = _grow(spark, subroots.select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("long").alias("size"),
        "id", "hash"), "top")
    root = top.select("hash").first()
    proved = runs.join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
    path = F.array().cast(SEGMENT)
    if links or top_links:
        proved = proved.join(_jump(spark, links + top_links), "id", "left")
        path = F.coalesce("path", path)
    proved = proved.select("subroot", "leaves", path.alias("path"), F.col("members.leaf").alias("hashes"),
                           F.posexplode("members"))
    own = F.when(F.col("leaves") > 1, F.array(_beside(F.col("hashes"), F.col("pos")))).otherwise(
        F.array().cast(SEGMENT))
    return proved.select("col.row.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
                         F.concat(own, "path").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row with this digest would have by its proof."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof in one string, level by level from left to right."""
    return _joined(F.transform(proof, lambda s: F.concat(s["before"], s["after"])))
