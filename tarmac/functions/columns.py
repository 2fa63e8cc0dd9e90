"""Column expressions shared by the analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import AFTER_NOON, BEFORE_NOON, DAY_NAMES, NOON

# Fields whose type is double: a value there is present when it is neither
# null nor NaN.  Every other field is present when non-null and, for text,
# not the empty string.
_NUMERIC_MEASURES = {"dep_delay", "arr_delay", "total_delay", "sum_delay"}
_TEXT_FIELDS = {"carrier", "carrier_alt", "flight_num", "origin", "dest",
                "stopover", "airport"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: str | Column) -> Column:
    """Round half up to two places: floor(x * 100 + 0.5) / 100.

    Ties go towards +infinity (-0.125 gives -0.12, 0.125 gives 0.13), unlike
    ``F.round`` which rounds half away from zero.
    """
    return (F.floor(col(x) * 100 + 0.5) / 100).cast("double")


def code_present(c: str | Column) -> Column:
    """A code is present when it is non-null and not the empty string.

    Codes are compared as stored: blanks and case are significant.
    """
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def number_present(c: str | Column) -> Column:
    """A double is present when it is non-null and not NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def weekday_valid(c: str | Column = "day_of_week") -> Column:
    c = col(c)
    return c.isNotNull() & c.between(1, 7)


def present(name: str) -> Column:
    """Presence test chosen by field name (see module notes)."""
    if name in _NUMERIC_MEASURES:
        return number_present(name)
    if name in _TEXT_FIELDS:
        return code_present(name)
    if name == "day_of_week":
        return weekday_valid(name)
    return F.col(name).isNotNull()


def all_present(names: list[str]) -> Column:
    """True when every named field is present; never null."""
    return reduce(lambda a, b: a & b, [present(n) for n in names])


def half_day(t: str | Column = "crs_dep_time") -> Column:
    """'B' for a scheduled departure up to and including noon, else 'A'."""
    t = col(t)
    return F.when(t <= NOON, F.lit(BEFORE_NOON)).when(t > NOON, F.lit(AFTER_NOON))


def day_name(d: str | Column = "day_of_week", upper: bool = False) -> Column:
    """Weekday name for 1 = Monday ... 7 = Sunday; null outside that range."""
    names = [n.upper() if upper else n for n in DAY_NAMES]
    d = col(d)
    return F.when(d.between(1, 7), F.element_at(F.array(*[F.lit(n) for n in names]), d))


def iso_weekday(date: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday, derived from a date."""
    return F.weekday(col(date)) + 1


def minute_of(date: str | Column, clock: str | Column) -> Column:
    """Minutes from 1970-01-01 00:00 to a date and a time written hhmm."""
    clock = col(clock)
    return (F.unix_date(col(date)) * 1440 + F.floor(clock / 100) * 60 + clock % 100).cast("long")


def fixed2(x: str | Column) -> Column:
    """A double printed with exactly two decimals; null or NaN give null."""
    x = col(x)
    return F.when(number_present(x), F.format_string("%.2f", x))


def hhmm(t: str | Column) -> Column:
    """A scheduled time printed as four zero-padded digits (720 -> '0720')."""
    t = col(t)
    return F.when(t.isNotNull(), F.format_string("%04d", t))
