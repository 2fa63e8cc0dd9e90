"""Word-level building blocks as Spark expressions over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
WHITE_CHARS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def has_words(text: Column) -> Column:
    """Whether there is any word, without looking for the others."""
    return F.ltrim(F.coalesce(text, F.lit("")), F.lit(WHITE_CHARS)) != ""


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
