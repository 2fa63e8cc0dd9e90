"""Mix sources to target weights by a minimum-cost flow.

A document may belong to several sources.  Documents are summed up by the set
of sources that they belong to, and tokens flow from these sets to the sources'
quotas.  The first use of a token is cheap and each repetition costs more, so
that nothing is repeated while unused text could fill the quota.  The flow says
how much of each set to use; documents are then taken in a seeded order.

Sources that share no document don't affect each other's flow.  One on its own
needs none, and each group of overlapping sources is solved in a task of its own.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.merkle import numbered
from tarmac.sinks.storage import materialize

BUCKETS = 1024
FEW = 256             # documents among which the end of a share is settled one by one
ORDER_BITS = 60


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """``sources`` (``size, weight``) with the ``target`` of each.

    The targets split ``total`` by weight, and none is above ``most`` times its
    source's size.  What a source can't take is split again among the others.
    """
    limit = most * F.col("size")
    left, weight, known = total, None, -1
    while True:
        full = F.lit(False) if weight is None else F.lit(left) * F.col("weight") / F.lit(weight) > limit
        taken, weight_left, n = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
                                            F.count_if(full)).first()
        if n == known or not weight_left:
            break
        left, weight, known = total - float(taken or 0), float(weight_left), n
    if weight is None:
        return sources.withColumn("target", F.lit(0.0))
    share = F.lit(left) * F.col("weight") / F.lit(weight)
    return sources.withColumn("target", F.least(share, limit.cast("double")))


def route(capacity: Sequence[int], members: Sequence[Sequence], quotas: Mapping, repeats: int) -> list[int]:
    """Tokens to use of each source set, repetitions included.

    ``capacity[i]`` tokens belong to the sources ``members[i]``; each can be used
    ``repeats`` times.  The cost of a use grows with its number, so all first
    uses are routed before any second one.  A later path never takes back what
    a set has sent, only where it went, which keeps each stage's flow cheapest.
    """
    sent = [dict.fromkeys(m, 0) for m in members]
    holders: dict = {}
    for i, m in enumerate(members):
        for s in m:
            holders.setdefault(s, []).append(i)
    open_quota = {s: round(q) for s, q in quotas.items()}
    used = [0] * len(capacity)
    for use in range(1, repeats + 1):
        for i, tokens in enumerate(capacity):
            while used[i] < use * tokens:
                # Breadth-first from the set to a source with room, over sets
                # that can move tokens from one of their sources to another.
                came: dict = {("set", i): None}
                queue, end = deque([("set", i)]), None
                while queue and end is None:
                    kind, x = node = queue.popleft()
                    if kind == "source" and open_quota.get(x, 0) > 0:
                        end = node
                        break
                    steps = ([("source", s) for s in members[x]] if kind == "set"
                             else [("set", j) for j in holders[x] if sent[j][x] > 0])
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                moved = min([use * tokens - used[i], open_quota[end[1]]] + [
                    sent[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == "source"])
                for a, b in zip(path, path[1:]):
                    if a[0] == "set":
                        sent[a[1]][b[1]] += moved
                    else:
                        sent[b[1]][a[1]] -= moved
                open_quota[end[1]] -= moved
                used[i] += moved
    return used


def _fitting(docs: Sequence[tuple[int, int]], wanted: int) -> list[int]:
    """Places of documents, in the order given, that make up nearly ``wanted`` tokens.

    All that fit are taken; then one may give way to a larger one that fits better.
    """
    taken, others = [], []
    for place, size in docs:
        fits = size <= wanted
        wanted -= size if fits else 0
        (taken if fits else others).append((place, size))
    swaps = [(b[1] - a[1], a, b) for a in taken for b in others if 0 < b[1] - a[1] <= wanted]
    if swaps:
        _, out, into = max(swaps)
        taken = [d for d in taken if d != out] + [into]
    return sorted(place for place, _ in taken)


def _use(spark: SparkSession, sets: DataFrame, sources: DataFrame, repeats: int) -> DataFrame:
    """Columns ``set, used``: tokens to use of each of the ``sets`` (``set, size, members``).

    ``members`` are the ids of ``sources`` (``id, target``).
    """
    alone = sets.where(F.size("members") == 1).select("set", "size", F.col("members")[0].alias("id"))
    shared = sets.where(F.size("members") > 1)
    limits = sources.select("id", F.bround("target").cast("long").alias("quota"))
    groups = None
    if not shared.isEmpty():
        links = shared.select(F.col("members")[0].alias("a"), F.explode("members").alias("b"))
        groups = materialize(spark, connected_components(spark, links), "source-groups")
        alone = alone.join(groups, alone["id"] == groups["node"], "left_anti")
    used = alone.join(limits, "id").select("set", F.least("quota", F.col("size") * repeats).alias("used"))
    if groups is None:
        return used

    def flow(rows: pd.DataFrame) -> pd.DataFrame:
        members = [m.tolist() for m in rows["members"]]
        order = sorted(range(len(rows)), key=lambda i: members[i])
        quotas = {s: q for m, quota in zip(members, rows["quotas"]) for s, q in zip(m, quota)}
        sent = route([int(rows["size"].iloc[i]) for i in order], [members[i] for i in order], quotas, repeats)
        return pd.DataFrame({"set": rows["set"].iloc[order].to_numpy(), "used": sent})

    of_group = (sets.select("set", "size", F.explode("members").alias("id")).join(groups.withColumnRenamed("node", "id"), "id")
                .join(limits, "id").groupBy("component", "set", "size")
                .agg(F.sort_array(F.collect_list(F.struct("id", "quota"))).alias("m"))
                .select("component", "set", "size", F.col("m.id").alias("members"), F.col("m.quota").alias("quotas")))
    return used.unionByName(of_group.groupBy("component").applyInPandas(flow, "set long, used long"))


def _seeded_part(spark: SparkSession, sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """Columns ``set, below, also``: per set, the seeded order's part that makes up ``left`` tokens.

    Documents whose ``place`` is under ``below`` are in, and so are the places
    listed in ``also``.  Each pass splits the range in which the share ends into
    buckets, until few documents are left in it, which are settled one by one.
    """
    ends = wanted.select("set", F.lit(0).cast("long").alias("low"), F.lit(1 << ORDER_BITS).alias("high"), "left")
    settled = []
    by_bucket = Window.partitionBy("set").orderBy("bucket")
    width = F.greatest(F.lit(1), F.expr(f"(high - low) div {BUCKETS}"))
    while True:
        buckets = (sized.join(ends, "set").where("place >= low and place < high")
                   .withColumn("width", width)
                   .groupBy("set", "low", "high", "left", F.expr("(place - low) div width").alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.countDistinct("place").alias("n")))
        buckets = buckets.select("*", (F.sum("size").over(by_bucket) <= F.col("left")).alias("fits"),
                                 F.sum("n").over(Window.partitionBy("set")).alias("all"))
        buckets = buckets.withColumn("skipped", F.col("fits") & (F.col("all") > FEW))
        # The range goes on past the bucket in which the share ends, so that there
        # are enough documents to choose from.
        rest = F.when(~F.col("skipped"), F.col("n")).otherwise(0)
        buckets = buckets.withColumn("so_far", F.sum(rest).over(by_bucket))
        inside = ~F.col("skipped") & ((F.col("so_far") == F.col("n")) | (F.col("so_far") <= FEW))
        start = F.col("low") + F.col("bucket") * width
        ranges = materialize(spark, buckets.groupBy("set").agg(
            F.coalesce(F.min(F.when(inside, start)), F.first("high")).alias("low"),
            F.coalesce(F.min(F.when(~F.col("skipped") & ~inside, start)), F.first("high")).alias("high"),
            (F.first("left") - F.sum(F.when(F.col("skipped"), F.col("size")).otherwise(0))).alias("left"),
            F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("n")), "ranges")
        settled.append(ranges.where(F.col("n") <= FEW).drop("n"))
        ends = ranges.where(F.col("n") > FEW).drop("n")
        if ends.isEmpty():
            break
    few = materialize(spark, reduce(DataFrame.unionByName, settled), "settled")

    @F.udf("array<long>", useArrow=True)
    def fitting(docs, left):
        return _fitting([(d["place"], d["size"]) for d in docs], left)

    last = (sized.join(few, "set").where("place >= low and place < high").groupBy("set", "left", "place")
            .agg(F.sum("size").alias("size")).groupBy("set", "left")
            .agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("docs"))
            .select("set", fitting("docs", "left").alias("also")))
    return few.select("set", F.col("low").alias("below")).join(last, "set", "left")


def _place(key: Column, seed: int) -> Column:
    """Where a document stands in the seeded order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - ORDER_BITS)


def plan_mix(spark: SparkSession, docs: DataFrame, sources: Column, size: Column,
             weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
             seed: int = 0, key: str = "doc_id") -> DataFrame:
    """What the mix takes of each set of sources that documents of ``docs`` belong to.

    Columns ``sources, source_size, target``, as in ``mix_sources``, which also explains
    the arguments, and ``full, below, also``, from which ``planned_copies`` tells how often
    a document is taken.  The plan has no row for documents without any source.
    """
    sized = materialize(spark, docs.select(
        F.array_distinct(sources).alias("sources"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        _place(F.col(key), seed).alias("place")), "sizes")
    sets = materialize(spark, sized.where(F.size("sources") > 0).groupBy("sources").agg(
        F.sum("size").alias("size")).withColumn("set", F.monotonically_increasing_id()), "source-sets")
    each = sets.select("set", "size", F.explode("sources").alias("source"))
    ranked = numbered(spark, each.groupBy("source").agg(F.sum("size").alias("size")).select(
        F.col("source").isNull().alias("unnamed"), "source", "size"), "unnamed", "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    named = materialize(spark, share_out(materialize(spark, ranked.select(
        F.col("place").alias("id"), "source", "size", weight.alias("weight")), "sources"), share * total, most), "targets")

    ids = each.join(named.select("id", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
    members = ids.groupBy("set", "size").agg(F.sort_array(F.collect_list("id")).alias("members"))
    members = materialize(spark, members, "members")
    used = materialize(spark, _use(spark, members, named, most).join(sets, "set"), "used")
    full = F.when(F.col("size") > 0, F.expr("used div greatest(size, 1)")).otherwise(1)
    first = named.select(F.col("source").alias("_first"), F.col("size").alias("source_size"), "target")
    table = used.select("set", "sources", full.alias("full"), F.when(
        F.col("size") > 0, F.col("used") % F.greatest("size", F.lit(1))).alias("left"))
    table = materialize(spark, table.join(first, F.col("sources")[0].eqNullSafe(F.col("_first"))).drop("_first"), "quotas")
    placed = sized.join(table.select("set", F.col("sources").alias("_sources")),
                        F.col("sources").eqNullSafe(F.col("_sources")))
    part = _seeded_part(spark, placed.select("set", "size", "place"),
                        table.where("left is not null").select("set", "left"))
    return materialize(spark, table.join(part, "set", "left").select(
        "sources", "source_size", "target", "full", "below", "also"), "mix-plan")


def planned_copies(plan: DataFrame, key: Column, filled: Column, seed: int = 0) -> Column:
    """How often the mix holds a document that is joined to its row of ``plan``.

    ``filled`` says whether the document has any tokens.
    """
    place = _place(key, seed)
    extra = (place < plan["below"]) | F.array_contains(plan["also"], place)
    return (F.coalesce(plan["full"], F.lit(0)) + F.when(extra & filled, 1).otherwise(0)).cast("int")


def mix_sources(spark: SparkSession, docs: DataFrame, sources: Column, size: Column,
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``key, sources, size, source_size, target, taken`` and ``copies`` per row of ``docs``.

    ``sources`` is an array column with the sources of a document, ``size`` its
    tokens.  Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times all tokens, none more than ``most`` times its own.
    ``source_size`` and ``target`` are those of the document's first source.
    ``copies`` says how often the mix holds the document, at most ``most`` times.

    Equal input and seed give the same mix.  Rows with equal keys are taken or
    left together, an empty table gives an empty mix, and documents without
    tokens fill no quota and are kept once.
    """
    sized = materialize(spark, docs.select(
        F.col(key).alias("key"), F.array_distinct(sources).alias("sources"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size")), "sized")
    plan = plan_mix(spark, sized, F.col("sources"), F.col("size"), weights, share, most, seed, "key")
    copies = planned_copies(plan, sized["key"], sized["size"] > 0, seed)
    return (sized.join(plan, sized["sources"].eqNullSafe(plan["sources"]), "left")
            .select(sized["key"].alias(key), sized["sources"], "size", "source_size", "target", copies.alias("copies"))
            .select(key, "sources", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))
