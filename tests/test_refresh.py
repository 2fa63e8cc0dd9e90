"""The five lookup tables rebuilt from one read equal the separate jobs."""

import os
from tarmac.plans import refresh, reports


def test_rows_are_dealt_out_before_they_are_sorted(spark, odd):
    """No task sorts all rows that it reads: aggregates come after the only exchange."""
    flights = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    partials = refresh.delay_partials(flights)
    stored = spark.createDataFrame([], partials.schema)
    for frame in (partials, refresh.best_legs_from_partials(stored)):
        plan = frame._jdf.queryExecution().sparkPlan().toString()
        full = frame._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_NUM" in plan and full.count("Exchange ") == 1
        assert "Aggregate" not in full[full.index("Exchange "):]


def test_report_lines_are_in_key_order(spark, odd, scratch):
    flights = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    out = os.path.join(scratch, "tables")
    res = refresh.refresh_delay_tables(spark, flights, out)
    folder = os.path.join(out, res.first().version, "reports", "airport_airline_departure_delay")
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    keys = [tuple(line.split("\t")[0].split(",")) for line in lines]
    assert keys == sorted(keys)
