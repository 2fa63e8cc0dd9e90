"""The training-data operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (decontamination, fill_in_middle, html_extraction, katz, licenses, line_dedup, merkle, mixing,
                        page_layouts, quality_rules, simhash, substring_dedup, url_filters)
from tarmac.llm.words import ascii_lower, word_count
from tarmac.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
NGRAM_WORDS = 2
REPEATED_WORDS = 13
URL_RULES = (
    url_filters.Rule("block", "net"), url_filters.Rule("allow", "example.net", "/en/"),
    url_filters.Rule("block", "example.com", "/de/"), url_filters.Rule("allow", "org", "/fr/"),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    model = html_extraction.train(page_layouts.training_pages())
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages, model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.simhash_groups(spark, read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of passages of benchmark items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = decontamination.build_index(spark, documents)
    found = decontamination.find_items(index, read_table(spark, data_dir, "benchmark"))
    hit = decontamination.words_hit()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document says about its licence."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(documents).select("doc_id", "license.*")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model of six sevenths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model, totals = katz.train(spark, documents.where(~held_out), NGRAM_WORDS)
    return katz.score(documents, model, totals, NGRAM_WORDS).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of the sources by weight takes every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(spark, documents, F.array("source"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL and its aliases."""
    pages = read_table(spark, data_dir, "pages")
    judged = url_filters.judge_urls(spark, pages.select("page_id", "url"), url_filters.html_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts and a digest of it without repeated lines."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_lines(documents, line_dedup.repeated_lines(spark, documents))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def row_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove that every document belongs to the corpus, and find those that were changed.

    Every fifth document, by its id's checksum, is checked in a changed form: its
    text in lower case.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.row_digest(*columns, F.col("text"))
    lowered = ascii_lower(F.col("text"))
    changed = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & (F.col("text") != lowered)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", leaf.alias("leaf"),
        F.when(changed, merkle.row_digest(*columns, lowered)).alias("changed_leaf"))
    proved = merkle.manifest(spark, documents, "source", "doc_id").withColumn(
        "folded_root", merkle.folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root",
                         F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word counts and a digest of it without passages of earlier ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.drop_repeated(spark, documents, REPEATED_WORDS)
    return kept.select("doc_id", "unique.n_words", "unique.n_removed",
                       F.sha2("unique.kept", 256).alias("kept_sha256"))


def middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, and a digest of it put back together."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    middle = F.col("middle")
    return fill_in_middle.fill_in_middle(documents).select(
        "doc_id", "middle.n", "middle.form", "middle.prefix_chars", "middle.middle_chars",
        F.sha2(middle["output"], 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(middle["output"], middle["form"]), 256).alias("restored_sha256"))
