"""Property tests: the JVM expressions agree with plain statements of the rules."""

import datetime
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.columns import round2
from tarmac.functions.parsing import parse_date, parse_int, parse_number

TOKENS = st.text(alphabet="0123456789+-.eE ,aNn/", max_size=8)
DATES = st.one_of(
    st.dates(min_value=datetime.date(1990, 1, 1), max_value=datetime.date(2030, 12, 31))
    .map(lambda d: d.isoformat()),
    st.text(alphabet="0123456789- T:", max_size=12))


def expected_number(s):
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def expected_int(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def expected_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return datetime.date.fromisoformat(s)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(TOKENS, min_size=1, max_size=40), st.lists(DATES, min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, tokens, dates):
    df = spark.createDataFrame([(t,) for t in tokens], "s string")
    got = df.select("s", parse_number("s").alias("n"), parse_int("s").alias("i")).collect()
    for r in got:
        assert r.n == expected_number(r.s) and r.i == expected_int(r.s)
    ddf = spark.createDataFrame([(d,) for d in dates], "s string")
    for r in ddf.select("s", parse_date("s").alias("d")).collect():
        assert r.d == expected_date(r.s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-300, 1500), min_size=1, max_size=9), min_size=1, max_size=30))
def test_rounded_means_follow_half_up(spark, groups):
    rows = [(g, float(v)) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(round2(F.avg("v")).alias("m")).collect()}
    for g, values in enumerate(groups):
        m = sum(values) / len(values)
        assert got[g] == math.floor(m * 100 + 0.5) / 100
