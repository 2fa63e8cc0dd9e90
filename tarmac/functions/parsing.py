"""Strict decoding of text fields into typed values.

Text arrives from two places: CSV archives (fields found by header name) and
comma-separated topic messages (fields found by position).  Both use the same
rules, evaluated on the JVM:

* an empty field is missing (null), and is not an error;
* a date must have the exact form yyyy-MM-dd and be a real calendar date;
* an integer must be an optional sign followed by digits and fit in 32 bits;
* a number must be a plain decimal (optional sign, digits, optional fraction
  and exponent) and be finite - ``NaN``, ``n/a`` or ``1,5`` are not numbers;
* anything else that does not parse becomes null and is flagged as bad.

Spark's own casts are more lenient (they trim blanks, accept ``2008-1-5``
and trailing time parts in dates, and parse ``NaN``), so each value is first
checked against the pattern of its type and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.columns import col
from tarmac.schema import FLIGHT_TYPES

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def empty_to_null(s: str | Column) -> Column:
    s = col(s)
    return F.when(s != F.lit(""), s)


def parse_date(s: str | Column) -> Column:
    s = col(s)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_int(s: str | Column) -> Column:
    s = col(s)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_number(s: str | Column) -> Column:
    s = col(s)
    v = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_clock(s: str | Column) -> Column:
    """A time of day written hhmm, 0000 to 2359, as an integer."""
    t = parse_int(s)
    return F.when(t.between(0, 2359) & (t % 100 < 60), t)


def parse_field(name: str, s: str | Column) -> Column:
    """Typed value of flight field ``name`` from its text; bad text gives null."""
    dtype = FLIGHT_TYPES[name].simpleString()
    if dtype == "date":
        return parse_date(s)
    if dtype == "int":
        return parse_int(s)
    if dtype == "double":
        return parse_number(s)
    return empty_to_null(s)


def field_bad(name: str, s: str | Column) -> Column:
    """True when the text is non-empty but does not parse as field ``name``."""
    s = col(s)
    if FLIGHT_TYPES[name].simpleString() == "string":
        return F.lit(False)
    return s.isNotNull() & (s != F.lit("")) & parse_field(name, s).isNull()


def split_fields(line: str | Column) -> Column:
    """Split a line on every comma, keeping empty fields (``a,,b,`` has 4)."""
    return F.split(col(line), ",", -1)
