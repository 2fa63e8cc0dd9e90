"""Lines that many documents share, kept only in the first of them.

Only hashes of lines are sorted, never their text.  They are range-partitioned,
sorted by document and position inside each partition, and read in that order,
so that the first document with a line comes first.  A line that very many
documents share would fill one partition.  So the sort runs twice: first within
slices of the documents, which spreads such a line evenly, then over the one
winner that each slice has left.  The answer is a small bitmap per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.words import WHITE_CHARS, ascii_lower

MIN_CHARS = 10
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """A compressed bitmap per document of the lines that it should lose.

    Columns ``doc_id, dropped``: ``dropped`` holds structs ``(word, bits)``,
    sorted by ``word``; bit ``i`` of ``bits`` stands for line ``64 * word + i``.
    Words without a set bit and documents that keep every line are left out.

    Lines are compared without surrounding white space and without regard to
    ASCII case.  Those of at least ``min_chars`` characters stay only in the
    smallest ``doc_id`` that has them, there each time.  Rows without a
    ``doc_id`` neither lose lines nor count as holders.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.posexplode(_lines(F.col(text))).alias("pos", "line"))
    # The length is checked first: trimming never makes a line longer.
    found = (found.where(F.char_length("line") >= min_chars)
             .withColumn("line", F.btrim("line", F.lit(WHITE_CHARS)))
             .where(F.char_length("line") >= min_chars)
             .select(ascii_lower(F.col("line")).alias("line"), "doc", "pos")
             .select(F.xxhash64("line").alias("hash"), F.hash("line").alias("check"),
                     F.pmod(F.xxhash64("doc"), F.lit(parts)).cast("int").alias("slice"), "doc", "pos"))
    by_slice = ["hash", "check", "slice"]
    ordered = (found.repartitionByRange(parts, *by_slice)
               .sortWithinPartitions(*by_slice, "doc", "pos"))
    first = F.first("doc").over(Window.partitionBy(*by_slice).orderBy("doc", "pos"))
    ordered = ordered.withColumn("slice_first", first)
    winners = (ordered.where("doc = slice_first").groupBy(*by_slice).agg(F.min("doc").alias("doc"))
               .repartitionByRange(parts, "hash", "check")
               .sortWithinPartitions("hash", "check", "doc"))
    overall = F.first("doc").over(Window.partitionBy("hash", "check").orderBy("doc"))
    winners = winners.select(*by_slice, overall.alias("first_doc"))
    late = ordered.join(winners, by_slice).where("doc <> first_doc")
    words = late.groupBy("doc", F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits"))
    return words.groupBy(F.col("doc").alias("doc_id")).agg(
        F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, text: str = "text", counts: bool = True) -> DataFrame:
    """``docs`` with the lines in ``bitmaps`` gone from ``text``, plus ``n_lines`` and ``n_dropped``.

    Without ``counts`` the two columns are not added.  ``n_lines`` counts the lines before dropping.  A null text has one empty
    line, and becomes an empty text only when it has a bitmap.
    """
    bits = bitmaps.select(
        F.col("doc_id").alias("_doc"), F.map_from_entries("dropped").alias("_words"),
        F.element_at("dropped", -1)["word"].alias("_last"),
        F.aggregate("dropped", F.lit(0), lambda n, w: n + F.bit_count(w["bits"])).alias("_n"))
    bits = bits.select("_doc", "_n", F.transform(F.sequence(F.lit(0), "_last"), lambda w: F.coalesce(
        F.try_element_at("_words", w), F.lit(0).cast("long"))).alias("_bits"))
    joined = docs.join(bits, docs["doc_id"] == bits["_doc"], "left")
    kept = F.filter(_lines(docs[f"`{text}`"]), lambda line, i: F.coalesce(F.getbit(
        F.get(bits["_bits"], F.floor(i / WORD_BITS).cast("int")), i % WORD_BITS), F.lit(0)) == 0)
    new = F.when(bits["_bits"].isNull(), docs[f"`{text}`"]).otherwise(F.array_join(kept, "\n"))
    carried = [new.alias(c) if c == text else docs[f"`{c}`"] for c in docs.columns]
    numbers = [F.size(_lines(docs[f"`{text}`"])).cast("long").alias("n_lines"),
               F.coalesce(bits["_n"], F.lit(0)).cast("long").alias("n_dropped")]
    return joined.select(*carried, *(numbers if counts else []))
