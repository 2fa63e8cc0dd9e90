"""Estimates within their stated error, audits and the change log against SQL,
hop counts against a plain breadth-first search, and the model's error law."""

import math
import os
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import sketches
from tarmac.plans import analytics, reports, streams
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repeated_record_audit(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(analytics.repeated_record_audit(spark, d), d, analytics.REPEATED_RECORD_AUDIT_SQL)


def test_rows_are_dealt_out_before_copies_are_counted(spark, odd):
    """No task holds all rows that it reads: the scan's stage has no aggregate."""
    plan = analytics.repeated_record_audit(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and "Aggregate" not in plan[plan.rindex("Exchange "):]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_late_load_audit(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(analytics.late_load_audit(spark, d), d, analytics.LATE_LOAD_AUDIT_SQL)


def test_best_leg_changes(spark, odd):
    got = analytics.best_leg_changes(spark, odd)
    assert_same(got, odd, analytics.BEST_LEG_CHANGES_SQL)
    # The last logged message of each key is the final best leg.
    last = (got.withColumn("_r", F.row_number().over(
        Window.partitionBy("flight_date", "origin", "dest", "ampm")
        .orderBy(F.desc("ts"), F.desc("msg_id")))).where("_r = 1")
        .select("flight_date", "origin", "dest", "ampm", "crs_dep_time", "carrier", "flight_num",
                "arr_delay"))
    assert_same(last, odd, streams.STREAM_BEST_LEGS_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_top_airports_within_error(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = duck(d, reports.AIRPORT_TRAFFIC_SQL)
    counts = dict(zip(exact.airport, exact.n_flights))
    tenth = sorted(counts.values(), reverse=True)[9]
    got = analytics.approx_top_airports(spark, d).collect()
    assert len(got) == 10 and [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.est_flights - counts[r.airport]) <= 0.01 * counts[r.airport]
        assert counts[r.airport] >= 0.98 * tenth


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_routes_within_two_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = duck(d, "SELECT count(*) AS n FROM (SELECT DISTINCT origin, dest FROM flight_records "
                    "WHERE origin IS NOT NULL AND origin <> '' AND dest IS NOT NULL AND dest <> '')").n[0]
    (r,) = analytics.approx_distinct_routes(spark, d).collect()
    assert abs(r.est_routes - exact) <= 0.02 * exact


def _rank_ok(sorted_values, value, q, tol):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, tol * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= slack for p in positions)


def test_approx_carrier_quantiles(spark, odd):
    got = analytics.approx_carrier_delay_quantiles(spark, odd).collect()
    values = duck(odd, "SELECT carrier, arr_delay FROM flight_records WHERE carrier IS NOT NULL "
                       "AND carrier <> '' AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)")
    per = defaultdict(list)
    for c, v in zip(values.carrier, values.arr_delay):
        per[c].append(v)
    assert {r.carrier for r in got} == set(per)
    for r in got:
        vals = sorted(per[r.carrier])
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p90, 0.9, 0.01)


def test_min_hops_matches_breadth_first_search(spark, odd):
    edges = duck(odd, "SELECT DISTINCT origin, dest FROM flight_records WHERE origin IS NOT NULL "
                      "AND origin <> '' AND dest IS NOT NULL AND dest <> '' AND origin <> dest")
    adj = defaultdict(set)
    for o, d in zip(edges.origin, edges.dest):
        adj[o].add(d)
    want = {}
    for src in list(adj):
        seen = {src: 0}
        todo = deque([src])
        while todo:
            x = todo.popleft()
            for y in adj.get(x, ()):
                if y not in seen:
                    seen[y] = seen[x] + 1
                    todo.append(y)
        for dst, h in seen.items():
            if dst != src:
                want[(src, dst)] = h
    got = {(r.origin, r.dest): r.hops for r in
           analytics.min_hops_between_airports(spark, odd).collect()}
    assert got == want


def test_arrival_delay_model_beats_route_means(spark, sf01, scratch):
    from tarmac.operators import model
    rows = model.model_rows(spark.read.parquet(os.path.join(sf01, "flight_records.parquet")))
    train_rows, test_rows = model.split_by_date(rows, analytics.LAST_TRAINING_DAY)
    scored = analytics.arrival_delay_model(spark, sf01, model_dir=os.path.join(scratch, "m"))
    assert scored.count() == test_rows.count()
    mae = scored.agg(F.avg(F.abs(F.col("arr_delay") - F.col("predicted_delay")))).first()[0]
    base = model.baseline_mae(train_rows, test_rows).first()[0]
    assert mae <= 0.9 * base
    assert os.path.isdir(os.path.join(scratch, "m", "stages"))
