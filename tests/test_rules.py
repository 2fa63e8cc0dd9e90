"""Behaviour on small hand-built rows: rounding, noon, ties, date gaps, nulls."""

import datetime
import random

from tarmac.functions.columns import half_day
from tarmac.operators import delays, legs, traffic
from tarmac.schema import FLIGHT_RECORD_SCHEMA

D = datetime.date
TS = datetime.datetime(2008, 1, 1)


def flights(spark, rows):
    """Rows as (date, dow, time, carrier, flight_num, origin, dest, dep, arr)."""
    data = [(d, w, t, None, c, n, o, de, dd, a, "test", TS) for d, w, t, c, n, o, de, dd, a in rows]
    return spark.createDataFrame(data, FLIGHT_RECORD_SCHEMA)


def test_means_round_half_up(spark):
    # Delays whose means are -0.125, 0.125 and -2.375.
    rows = ([(D(2008, 1, 1), 2, 900, "AA", "1", "X", "Y", None, v) for v in [-1.0, 0.0, 0.0, 0.0,
                                                                             0.0, 0.0, 0.0, 0.0]]
            + [(D(2008, 1, 1), 2, 900, "BB", "1", "X", "Y", None, v) for v in [1.0] + [0.0] * 7]
            + [(D(2008, 1, 1), 2, 900, "CC", "1", "X", "Y", None, v) for v in [-19.0] + [0.0] * 7])
    got = {r.carrier: r.avg_delay for r in delays.carrier_arrival_delay(flights(spark, rows)).collect()}
    assert got == {"AA": -0.12, "BB": 0.13, "CC": -2.37}


def test_noon_is_morning(spark):
    rows = [(D(2008, 1, 1), 2, t, "AA", str(t), "X", "Y", None, 1.0) for t in [1159, 1200, 1201]]
    f = flights(spark, rows)
    labels = {r.crs_dep_time: r.ampm for r in
              f.select("crs_dep_time", half_day("crs_dep_time").alias("ampm")).collect()}
    assert labels == {1159: "B", 1200: "B", 1201: "A"}
    # 1159 and 1200 share the morning key with equal delays; the earlier one wins.
    got = {r.crs_dep_time: r.ampm for r in legs.best_legs(f).collect()}
    assert got == {1159: "B", 1201: "A"}


def test_each_endpoint_counts_on_its_own(spark):
    rows = [(D(2008, 1, 1), 2, 900, "AA", "1", "X", "Y", 1.0, 1.0),
            (D(2008, 1, 1), 2, 900, "AA", "1", None, "Y", 1.0, None),
            (D(2008, 1, 1), 2, 900, "AA", "1", "", "Z", 1.0, 2.0),
            (D(2008, 1, 1), 2, 900, "AA", "1", "x ", "x ", 1.0, 2.0)]
    f = flights(spark, rows)
    got = {r.airport: r.n_flights for r in traffic.airport_traffic(f).collect()}
    assert got == {"X": 1, "Y": 2, "Z": 1, "x ": 2}
    # The row without an origin stays out of route means; the one without
    # an arrival delay still counts for departure means.
    dep = {(r.origin, r.dest): r.avg_delay for r in delays.route_departure_delay(f).collect()}
    arr = {(r.origin, r.dest): r.avg_delay for r in delays.route_arrival_delay(f).collect()}
    assert dep == {("X", "Y"): 1.0, ("x ", "x "): 1.0} and arr == {("X", "Y"): 1.0, ("x ", "x "): 2.0}


def test_unseen_weekdays_are_absent_and_bad_weekdays_rejected(spark):
    rows = [(D(2008, 1, 7), w, 900, "AA", "1", "X", "Y", 1.0, 4.0) for w in [1, 1, 0, 8, None]]
    got = delays.weekday_arrival_delay(flights(spark, rows)).collect()
    assert [(r.day_of_week, r.day_name, r.avg_delay) for r in got] == [(1, "Monday", 4.0)]


def test_best_leg_ties_ignore_row_order(spark):
    rows = [(D(2008, 9, 6), 6, 1045, "MQ", "4052", "CMI", "ORD", None, -14.0),
            (D(2008, 9, 6), 6, 910, "MQ", "4373", "CMI", "ORD", None, -14.0),
            (D(2008, 9, 6), 6, 910, "MQ", "0412", "CMI", "ORD", None, -14.0),
            (D(2008, 9, 6), 6, 910, "MQ", "412", "CMI", "ORD", None, -14.0),
            (D(2008, 9, 6), 6, 910, "AA", "9", "CMI", "ORD", None, -13.0)]
    answers = set()
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        (r,) = legs.best_legs(flights(spark, shuffled).repartition(3)).collect()
        answers.add((r.crs_dep_time, r.carrier, r.flight_num))
    assert answers == {(910, "MQ", "0412")}


def _leg(d, t, o, de, delay, carrier="AA", num="1"):
    return (d, 1, t, carrier, num, o, de, None, delay)


def test_both_half_days_survive_with_equal_delays(spark):
    rows = [_leg(D(2008, 6, 1), 800, "X", "Y", 0.0), _leg(D(2008, 6, 1), 1600, "X", "Y", 0.0)]
    got = {r.ampm for r in legs.best_legs(flights(spark, rows)).collect()}
    assert got == {"A", "B"}


def test_with_half_day_keeps_every_row(spark):
    rows = [(D(2008, 1, 1), 2, t, "AA", "1", "X", "Y", None, None) for t in [0, 1200, 1201, 2355]]
    rows.append((D(2008, 1, 1), 2, None, "AA", "1", "X", "Y", None, None))
    got = [r.ampm for r in legs.with_half_day(flights(spark, rows)).orderBy("crs_dep_time").collect()]
    assert got == [None, "B", "B", "A", "A"]
