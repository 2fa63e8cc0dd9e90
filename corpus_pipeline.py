"""From raw documents to a weighted training mix, in five stages.

Each stage is written to the shared folder and read again by the next, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, line_dedup, mixing, quality_rules, queries, simhash
from tarmac.llm.words import has_words, word_count
from tarmac.sinks.storage import materialize
from tarmac.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that several documents share in the first of them only."""
    kept = line_dedup.drop_lines(docs, line_dedup.repeated_lines(spark, docs), counts=False)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(spark, docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of ``copies`` that it holds of each.

    Rows without a ``doc_id`` take part like any others.  A column ``copies`` that the
    documents have already is replaced.
    """
    # The plan has a row per source, so the texts stay where they are when it is joined.
    plan = mixing.plan_mix(spark, docs.select("doc_id", "source", "text"), F.array("source"), word_count(F.col("text")))
    copies = mixing.planned_copies(plan, docs["doc_id"], has_words(docs["text"]))
    return docs.join(plan, F.array(docs["source"]).eqNullSafe(plan["sources"])).where(copies > 0).select(
        *[docs[f"`{c}`"] for c in docs.columns if c != "copies"], copies.alias("copies"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
