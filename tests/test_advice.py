"""Advice on carriers, days of aircraft and unknown airport codes against plain recomputation."""

import datetime

import pytest
from pyspark.sql import functions as F
from tarmac.operators import timetable as ops
from tarmac.operators.quality import unknown_codes
from tarmac.plans import archives as plans
from tarmac.schema import LAYOUTS
from tarmac.sources.tables import archive_files, feed_lines, flight_records, trip_requests
from tests.test_archives import brute_rows
from tests.test_timetable import minute, number


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf001, odd):
    return {"sf0.001": sf001, "odd": odd}[request.param]


def _time(day, hour=0):
    return datetime.datetime(2008, 1, day, hour, tzinfo=datetime.timezone.utc)


def plain_days(rows):
    """{(aircraft, day): (flights, minutes)} of {header: text} rows."""
    flights = set()
    for f in rows:
        leaves, delay = minute(f.get("FlightDate"), f.get("CRSDepTime")), number(f.get("DepDelay"))
        if f.get("TailNum") and leaves is not None and delay is not None and number(f.get("Cancelled")) != 1:
            flights.add((f["TailNum"], f["FlightDate"], leaves, delay, f["FlightNum"], f["Origin"], f["Dest"]))
    left = {}
    for tail, day, leaves, delay, *_ in flights:
        left.setdefault(tail, {}).setdefault(datetime.date.fromisoformat(day), []).append(leaves + delay)
    out = {}
    for tail, days in left.items():
        for n in range((max(days) - min(days)).days + 1):
            day = min(days) + datetime.timedelta(n)
            times = days.get(day)
            out[tail, day] = (len(times), round(max(times) - min(times), 6)) if times else (0, None)
    return out


def _days(df):
    rows = df.collect()
    out = {(r.tail_num, r.flight_date): (r.n_flights, None if r.minutes_between is None else round(r.minutes_between, 6))
           for r in rows}
    assert len(out) == len(rows)
    return out


def test_aircraft_days_match_plain_reading(spark, folder):
    files = archive_files(spark, folder).select("path", "content").collect()
    want = plain_days(f for _, f in brute_rows([tuple(r) for r in files], ops.AIRCRAFT_HEADERS))
    assert want and _days(plans.aircraft_daily_utilisation(spark, folder)) == want


def test_aircraft_days_of_odd_rows(spark):
    # Made-up archive text in the order of the headers.
    rows = [
        ("N1", "2008-01-01", "0600", "0.00", "1", "A", "B", "0.00"), ("N1", "2008-01-01", "0600", "0.00", "1", "A", "B", "0.00"),
        ("N1", "2008-01-01", "2350", "30.50", "2", "B", "A", ""), ("N1", "2008-01-04", "0700", "5", "1", "A", "B", None),
        ("N1", "2008-01-09", "0700", "5", "1", "A", "B", "1.00"), ("N1", "2008-01-09", "2460", "5", "1", "A", "B", "0"),
        ("N1", "2008-01-09", "0700", "NaN", "1", "A", "B", "0"), ("", "2008-01-01", "0700", "5", "1", "A", "B", "0"),
        ("N2", "2008-01-01", "0700", "5", None, None, None, "0")]
    raw = spark.createDataFrame(rows, ", ".join(f"{h} string" for h in ops.AIRCRAFT_HEADERS))
    day = datetime.date
    assert _days(ops.aircraft_days(raw)) == {
        ("N1", day(2008, 1, 1)): (2, 1100.5), ("N1", day(2008, 1, 2)): (0, None), ("N1", day(2008, 1, 3)): (0, None),
        ("N1", day(2008, 1, 4)): (1, 0.0), ("N2", day(2008, 1, 1)): (1, 0.0)}


def test_unknown_codes_match_plain_counts(spark, folder):
    files = archive_files(spark, folder).select("path", "content").collect()
    known = {f.get(h) for _, f in brute_rows([tuple(r) for r in files]) for h in ("Origin", "Dest")} - {"", None}
    want = {}

    def use(table, code):
        if code and code not in known:
            want[table, code] = want.get((table, code), 0) + 1

    for r in flight_records(spark, folder).select("origin", "dest").collect():
        for code in r:
            use("flight_records", code)
    for r in trip_requests(spark, folder).select("origin", "stopover", "dest").collect():
        for code in r:
            use("trip_requests", code)
    for topic, line in {r.msg_id: (r.topic, r.line) for r in feed_lines(spark, folder).collect()}.values():
        fields = dict(zip(LAYOUTS.get(topic, []), line.split(",")))
        use("feed_lines", fields.get("origin"))
        use("feed_lines", fields.get("dest"))
    rows = plans.unknown_airport_codes(spark, folder).collect()
    assert {(r.table_name, r.code): r.n_uses for r in rows} == want and len(rows) == len(want)
    for r in rows:
        tidy = r.code.upper().strip(" ")
        assert r.meant == (tidy if tidy in known else None)


def test_unknown_codes_suggest_the_one_meant(spark):
    known = spark.createDataFrame([("ABC",), ("abd",)], "code string")
    used = spark.createDataFrame([("t", c) for c in ["ABC", " abc ", " abc ", "abd", "ABD", "", None, "zz"]],
                                 "table_name string, code string")
    got = {tuple(r) for r in unknown_codes(used, known).collect()}
    assert got == {("t", " abc ", 2, "ABC"), ("t", "ABD", 1, None), ("t", "zz", 1, None)}
    assert unknown_codes(used.where(F.lit(False)), known).count() == 0
