"""Daily merges equal one pass over all rows, across stops and crashes."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.legs import best_legs
from tarmac.plans import incremental
from tests.oracle import rows_of_spark


def _few_days(spark, odd, n_days=6):
    flights = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    days = incremental.load_days(flights)
    # Early days plus every late-loaded row of those flight dates' months.
    chosen = days[:n_days] + days[-2:]
    return flights.where(incremental.batch_day().isin(chosen)), chosen


class Crash(RuntimeError):
    pass


def test_untouched_months_are_not_rewritten(spark, odd, scratch):
    flights, days = _few_days(spark, odd, n_days=3)
    root = os.path.join(scratch, "legs")
    merge = incremental.best_leg_merge(root)
    merge.run(spark, flights.where(incremental.batch_day() == days[0]), days_per_commit=1)
    before = merge.store.versions(spark)
    later = flights.where(incremental.batch_day() == days[1])
    touched = {f"month={r.m}" for r in later.select(
        F.trunc("flight_date", "month").cast("string").alias("m")).distinct().collect()}
    merge.run(spark, flights.where(incremental.batch_day().isin(days[:2])), days_per_commit=1)
    after = merge.store.versions(spark)
    changed = {month for month in after if before.get(month) != after[month]}
    assert changed == touched
    # One commit writes each changed month once, and nothing else.
    newest = max(os.listdir(os.path.join(root, "data")))
    assert {m for m in os.listdir(os.path.join(root, "data", newest)) if m.startswith("month=")} == touched


def test_open_day_is_left_for_a_later_run(spark, odd, scratch):
    flights, days = _few_days(spark, odd, n_days=4)
    merge = incremental.route_mean_merge(os.path.join(scratch, "sums"))
    merge.run(spark, flights, days_per_commit=2, until=days[2])
    assert set(merge.store.committed_batches(spark)) == set(days[:2])
    merge.run(spark, flights, days_per_commit=2)
    assert set(merge.store.committed_batches(spark)) == set(days)


@pytest.mark.parametrize("make", [incremental.best_leg_merge, incremental.route_mean_merge])
def test_rows_loaded_later_the_same_day_are_merged_next(spark, odd, scratch, make):
    flights, days = _few_days(spark, odd, n_days=2)
    noon = F.date_format("ingested_at", "HH") < "12"
    merge, whole = make(os.path.join(scratch, "parts")), make(os.path.join(scratch, "whole"))
    assert flights.where(noon).count() and flights.where(~noon).count()
    merge.run(spark, flights.where(noon))
    as_of_noon = merge.table(spark)
    n = as_of_noon.count()
    merge.run(spark, flights)
    assert merge.run(spark, flights) == 0
    whole.run(spark, flights)
    columns = whole.table(spark).columns
    assert sorted(rows_of_spark(merge.table(spark).select(*columns)), key=repr) == sorted(
        rows_of_spark(whole.table(spark)), key=repr)
    # A reader that opened the table before still sees it whole.
    assert as_of_noon.count() == n
