"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint sums up the word shingles of a text in 64 bits, and texts whose
fingerprints differ in few bits are near copies.  To find such pairs without
comparing all of them, the fingerprint is cut into segments that form a ring.
If two fingerprints differ in at most ``t`` of ``m`` segments' bits, then some
chain of consecutive segments stays within its share of the budget at every
length: at most ``t/m`` differing bits in the first segment, ``2t/m`` in the
first two, and so on.  The first two conditions become the key of an equi-join,
the third is checked on the candidates, and the full distance comes last.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.sinks.storage import materialize

BITS = 64
SEED = 42
CHUNK = 1 << 16  # shingles hashed at a time, which bounds memory for long texts


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    words = (text or "").encode().lower().split()  # ASCII case and white space only
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    above = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, CHUNK):
        part = range(start, min(count, start + CHUNK))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                           for i in part], dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        above += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(above * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle: int):
    """Column of fingerprints of the text column named ``text``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(F.col(text))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``print, node``.  A pair may
    come more than once.
    """
    segments = 4
    while segments <= max_bits:  # the first segment of a chain must agree exactly
        segments *= 2
    if segments > BITS // 2:
        raise ValueError(f"max_bits must be below {BITS // 2}")
    width = BITS // segments
    budget = [max_bits * length // segments for length in range(1, 4)]

    def ring(i: int):
        """The fingerprint turned so that segment ``i`` comes first."""
        if i == 0:
            return F.col("print")
        return F.shiftleft("print", i * width).bitwiseOR(F.shiftrightunsigned("print", BITS - i * width))

    chains = prints.select("print", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), ring(i).alias("turned")) for i in range(segments)]
    )).alias("chain")).select("print", "node", "chain.*").withColumn(
        "head", F.shiftrightunsigned("turned", BITS - 2 * width))
    # The second segment may differ in one bit.  One of the two has that bit
    # set, so looking up the key with a set bit cleared finds each pair.
    cleared = [0] + ([1 << j for j in range(width)] if budget[1] else [])
    probes = (chains.withColumn("bit", F.explode(F.array(*[F.lit(b).cast("long") for b in cleared])))
              .where(F.col("head").bitwiseAND(F.col("bit")) == F.col("bit"))
              .select("start", F.col("head").bitwiseXOR(F.col("bit")).alias("head"), "bit",
                      F.col("print").alias("print_a"), F.col("turned").alias("turned_a"),
                      F.col("node").alias("a")))
    kept = chains.select("start", "head", F.col("print").alias("print_b"),
                         F.col("turned").alias("turned_b"), F.col("node").alias("b"))
    third = F.shiftrightunsigned(F.col("turned_a").bitwiseXOR(F.col("turned_b")), BITS - 3 * width)
    far = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b")))
    return (probes.join(kept, ["start", "head"])
            .where((F.bit_count(third) <= budget[2]) & (far <= max_bits)
                   & ((F.col("bit") > 0) | (F.col("print_a") < F.col("print_b"))))
            .select("a", "b"))


def simhash_groups(spark: SparkSession, docs: DataFrame, shingle: int, max_bits: int,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its ``key``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest key that near copies lead to, the document's
    own included.  Texts that are null or have no word share the fingerprint
    zero and are linked like any other.  Repeated rows stay repeated.  A null
    key never names a component unless all members are null.  No rows give an
    empty result.
    """
    prints = materialize(spark, docs.select(
        F.col(key).alias("key"), fingerprint_column(text, shingle).alias("print")), "prints")
    distinct = prints.groupBy("print").agg(F.min("key").alias("node"))
    linked = connected_components(spark, close_pairs(distinct, max_bits))
    found = (distinct.join(linked, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(found, "print").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Keep of each group of near copies the document with the smallest ``doc_id``.

    Rows without a ``doc_id`` can't be told apart and stay.
    """
    groups = simhash_groups(spark, docs, shingle, max_bits)
    # Once stored, the list's size is known, and a short one spares the texts a shuffle.
    gone = materialize(spark, groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
