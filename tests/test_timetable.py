"""Connections, known delays and journeys against plain searches through all flights."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators import timetable as ops
from tarmac.operators.running import best_before
from tarmac.plans import timetable as plans
from tarmac.sources.tables import archive_files, trip_requests
from tests.test_archives import _files, brute_rows

START = datetime.date(2008, 2, 27)
RAW = ", ".join(f"{h} string" for h in ops.HEADERS)


def made_flights(n, airports, seed, days=4):
    """Made-up archive text, with repeats, ties, blanks and fields that don't parse."""
    rng = random.Random(seed)

    def clock():
        return f"{rng.randrange(24):02d}{rng.choice([0, 15, 30, 59]):02d}"

    def delay():
        return rng.choice(["", "n/a", "NaN", "0.00", "-5.00", "30.00", "95.50", "1500.00"])

    rows = []
    for i in range(n):
        rows.append((str(START + datetime.timedelta(rng.randrange(days))), clock(), clock(), rng.choice(["AA", ""]),
                     str(i % 7), rng.choice(airports), rng.choice(airports), delay(), delay()))
    rows += rows[:n // 10]
    rows += [("", "0100", "0200", "AA", "1", "A", "B", "1", "1"), ("2008-02-28", "2460", "0200", "AA", "1", "A", "B", "1", "1"),
             ("2008-02-28", "0100", "", "AA", "1", "A", "B", "1", "1"), ("2008-02-28", "0100", "0200", "AA", "1", "", "B", "1", "1")]
    return rows


def number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if value == value else None


def minute(day, clock):
    if not day or not clock or not clock.isdigit() or int(clock) > 2359 or int(clock) % 100 > 59:
        return None
    days = (datetime.date.fromisoformat(day) - datetime.date(1970, 1, 1)).days
    return days * 1440 + int(clock) // 100 * 60 + int(clock) % 100


def plain(rows):
    """(departs, arrives, origin, dest, dep_delay, arr_delay, row) of each flight."""
    out = []
    for r in rows:
        leaves, due = minute(r[0], r[1]), minute(r[0], r[2])
        if leaves is None:
            due = None
        elif due is not None and due < leaves:
            due += 1440
        out.append((leaves, due, r[5] or None, r[6] or None, number(r[7]), number(r[8]), r))
    return out


def connections(flights):
    """Every pair of flights, looked at in turn."""
    out = {}
    usable = [f for f in flights if None not in f[:4]]
    at = {}
    for f in usable:
        at.setdefault(f[2], []).append(f)
    for a in usable:
        for b in at.get(a[3], []):
            if 45 <= b[0] - a[1] <= 180:
                n = out.setdefault((a[2], a[3], b[3]), [0, 0, 0])
                n[0] += 1
                if a[5] is not None and b[4] is not None:
                    n[1] += 1
                    n[2] += a[1] + a[5] > b[0] + b[4]
    return {k: (*n, n[2] / n[1] if n[1] else None) for k, n in out.items()}


def known_delays(flights):
    out = []
    for f in flights:
        if f[0] is None or f[2] is None:
            continue
        seen = [(a[1] + a[5], a[5]) for a in flights
                if a[1] is not None and a[5] is not None and a[3] == f[2] and a[1] + a[5] < f[0]]
        last = max(seen, default=None)
        out.append((f[0], f[2], f[6][4], *((last[1], f[0] - last[0]) if last else (None, None))))
    return sorted(out, key=repr)


def test_connections_and_delays_of_made_flights(spark):
    rows = made_flights(400, "ABC", 1)
    flights = ops.timetable(spark.createDataFrame(rows, RAW))
    got = {tuple(r[:3]): tuple(r[3:]) for r in ops.short_connections(flights).collect()}
    assert got == connections(plain(rows)) and got
    delays = ops.last_known_delay(flights).select(
        ops.minute_of("flight_date", "crs_dep_time"), "origin", "flight_num", "last_arr_delay", "minutes_since")
    assert sorted(map(tuple, delays.collect()), key=repr) == known_delays(plain(rows))


def test_connections_of_the_archives(spark, sf01):
    text = [tuple(f.get(h) for h in ops.HEADERS) for f in every_field("sf0.01")]
    got = {tuple(r[:3]): tuple(r[3:]) for r in plans.same_day_connections(spark, sf01).collect()}
    assert got == connections(plain(text)) and got
    rows = plans.delay_known_before_departure(spark, sf01).collect()
    assert len(rows) == len(known_delays(plain(text)))


def every_field(folder):
    """The archives' rows by header name, read with the standard library."""
    return [fields for _, fields in brute_rows(_files(folder), ops.HEADERS)]


def test_connections_need_no_pair_of_all_flights(spark):
    flights = ops.timetable(spark.createDataFrame(made_flights(20, "AB", 2), RAW))
    plan = ops.short_connections(flights)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def earliest(flights, origin, dest, day, most):
    """Arrival and number of flights of the best journey, by trying all of them."""
    found = []
    usable = [f for f in flights if None not in f[:4]]
    begin = minute(str(day), "0000")

    def go(place, ready, n):
        for f in usable:
            if f[2] == place and f[0] >= ready:
                if f[3] == dest:
                    found.append((f[1], n + 1))
                if n + 1 < most:
                    go(f[3], f[1] + 45, n + 1)

    go(origin, begin, 0)
    return min(found, default=None)


@pytest.mark.parametrize("seed", [3, 4])
def test_journeys_equal_a_search_through_all(spark, seed):
    rows = made_flights(45, "ABCDEF", seed)
    flights = plain(rows)
    asked = [(i, a, b, START + datetime.timedelta(i % 5)) for i, (a, b) in enumerate(itertools.product("ABCDEFX", repeat=2))]
    asked += [(100, None, "B", START), (101, "A", None, START), (102, "A", "B", None), (103, *asked[1][1:])]
    requests = spark.createDataFrame(asked, "request_id long, origin string, dest string, flight_date date")
    got = ops.earliest_journeys(spark, ops.timetable(spark.createDataFrame(rows, RAW)), requests).collect()
    assert sorted(r.request_id for r in got) == sorted(a[0] for a in asked)
    named = {f"{r[0]} {r[1]} {r[3]} {r[4]} {r[5]} {r[6]}": f for r, f in zip(rows, flights)}
    for r in got:
        _, origin, dest, day = next(a for a in asked if a[0] == r.request_id)
        best = earliest(flights, origin, dest, day, 3) if None not in (origin, dest, day) else None
        assert r.found == (best is not None)
        if best is None:
            assert tuple(r[2:]) == (None,) * 4
            continue
        assert (minute(str(r.arr_date), f"{r.arr_time:04d}"), r.n_flights) == best
        ready, place = minute(str(day), "0000"), origin
        for flight in r.flights:
            leaves, due, start, end, *_ = named[flight]
            assert start == place and leaves >= ready
            place, ready = end, due + 45
        assert place == dest and len(r.flights) == r.n_flights


def test_journeys_of_stored_requests(spark, sf001):
    got = plans.earliest_arrival_journeys(spark, sf001)
    assert got.count() == trip_requests(spark, sf001).count() and archive_files(spark, sf001).count()
    assert got.where("found").count() > 0


@pytest.mark.parametrize("inclusive", [False, True])
def test_best_before_carries_over_slices(spark, inclusive):
    rng = random.Random(7)
    events = [(rng.choice("ab"), rng.randrange(100), rng.randrange(50)) for _ in range(60)] + [(None, 1, 99), ("a", None, 99)]
    rows = [(i, rng.choice("abc"), rng.randrange(120)) for i in range(80)] + [(80, None, 5), (81, "a", None)]
    got = best_before(spark.createDataFrame(rows, "id int, k string, at int"),
                      spark.createDataFrame(events, "k string, at int, value int"), ["k"], 10, F.min, inclusive)
    want = {i: min((v for key, t, v in events if None not in (k, at, key, t) and key == k
                    and (t <= at if inclusive else t < at)), default=None) for i, k, at in rows}
    assert {r.id: r.found for r in got.collect()} == want
