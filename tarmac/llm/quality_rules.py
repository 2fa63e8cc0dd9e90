"""Heuristic quality rules compiled into Spark expressions.

``RULES`` is a table of thresholds.  Each row names a measure of a text and the
range in which a good document lies; the table becomes part of one projection,
so that judging a corpus is a single pass without a shuffle or Python code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import words

WINDOW = 8        # words; a window found twice marks its words as repeated
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of the words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it not of on or that the this to was with you "
    "als auf das dem den der des die ein eine es im ist mit nicht sich und von zu "
    "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con del el en las lo los no para por se su una y").split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
UNSPACED = ("zh", "ja", "th", "lo", "km", "my")  # languages written without spaces between words


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; None leaves a side open.

    It also passes when the measure is null, as it says nothing about the text's language.
    """

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "mean_word_chars", 2, 14),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "dup_line_char_share", None, 0.3),
)


def _measures() -> dict[str, Column]:
    """The measures that rules may name, over the counts of ``with_counts``."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.when(F.coalesce(~F.col("_lang").isin(*UNSPACED), F.lit(True)), F.col("word_chars") / n),
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_word_share": F.when(F.col("_lang").isin(*STOP_WORD_LANGUAGES), F.col("n_stop_words") / n),
        "dup_line_char_share": F.col("n_dup_line_chars") / F.greatest(F.col("n_line_chars"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / n,
    }


def with_counts(docs: DataFrame, text: str, carry: list[str], lang: Column) -> DataFrame:
    """The columns ``carry`` and the counts of each text that the rules build on.

    ``_lang`` is the language of ``lang`` without region or script, as in ``en`` for ``en-GB``.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    capitalised = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]
    counted = docs.select(
        *carry, words(full).alias("_words"), F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0)).alias("_lang"),
        F.regexp_count(full, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(full, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    line_chars = F.char_length(F.array_join("_lines", "")).cast("long")
    counted = counted.select(
        *carry, "_lang", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("_words", lambda w: w.isin(capitalised))).cast("long").alias("n_stop_words"),
        line_chars.alias("n_line_chars"),
        (line_chars - F.char_length(F.array_join(F.array_distinct("_lines"), ""))).alias("n_dup_line_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(1)))
    counted = counted.withColumn("_windows", F.when(
        F.size("_hashes") >= WINDOW,
        F.transform(starts, lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))))
    # Only texts with a repeated window need to know where it stands: sorting
    # windows by content puts equal ones side by side.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    counted = counted.withColumn("_starts", F.sort_array(F.transform(F.filter(
        "_sorted", lambda x, i: F.coalesce(F.get("_sorted", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n"),
                              (s + WINDOW).alias("end")), lambda a: a["n"])
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_hashes", "_windows", "_sorted", "_starts")


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                  carry: tuple[str, ...] = ("doc_id",), lang: str | None = "lang") -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed``, ``kept`` and ``failed_rules``.

    A text of fewer than 20 words, or with more than 30% of its words inside
    repeated 8-word windows, fails whatever the table says.  Null and empty
    texts have no words and fail.  Repeated rows are judged alike.  ``lang`` names
    the column of language codes, None if there is none; stop words count only
    against texts in a language whose stop words are listed.
    """
    measures = _measures()
    failed = [F.when((F.lit(False) if r.low is None else measures[r.measure] < r.low)
                     | (F.lit(False) if r.high is None else measures[r.measure] > r.high), F.lit(r.name))
              for r in rules]
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    # The row number is never negative.  It keeps filters on the verdict above the
    # counts; moved below, they would repeat the counts' expressions many times.
    counted = with_counts(docs, text, list(carry), F.lit(None).cast("string") if lang is None else F.col(lang))
    return (counted.withColumn("_at", F.monotonically_increasing_id())
            .withColumn("failed_rules", F.array_compact(F.array(*failed, F.lit(None).cast("string"))))
            .withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0) & (F.col("_at") >= 0))
            .drop("_at", "_lang"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = judge_quality(docs.select(row), rules, "_row.text", ("_row",),
                           "_row.lang" if "lang" in docs.columns else None)
    return judged.where("kept").select("_row.*")
