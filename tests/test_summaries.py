"""Daily sketches within their stated bounds, and subtotals against SQL."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from tarmac.plans import analytics
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_cube_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    cube = analytics.delay_cube(spark, data)
    assert_same(cube, data, analytics.DELAY_CUBE_SQL)
    levels = cube.groupBy("carrier_total", "origin_total", "month_total").agg(F.sum("n_flights").alias("n")).collect()
    assert len(levels) == 8 and len({r.n for r in levels}) == 1


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_merged_days_stay_within_their_bounds(spark, request, folder):
    data = request.getfixturevalue(folder)
    odd_periods = spark.sql("SELECT date'2008-01-17' AS period_start, date'2008-03-02' AS period_end "
                            "UNION ALL SELECT date'2007-01-01', date'2010-12-31'")
    rows = analytics.stored_delay_sketches(spark, data).collect()
    months = duck(data, """SELECT DISTINCT date_trunc(u, flight_date) AS p, u FROM flight_records, (VALUES ('month'), ('year')) t(u)
                           WHERE flight_date IS NOT NULL""")
    assert len(rows) == len(months)
    for r in rows + analytics.stored_delay_sketches(spark, data, odd_periods).collect():
        inside = f"FROM flight_records WHERE flight_date BETWEEN '{r.period_start}' AND '{r.period_end}'"
        delays = duck(data, f"SELECT arr_delay {inside} AND arr_delay IS NOT NULL AND NOT isnan(arr_delay) ORDER BY 1")
        delays = delays.arr_delay.tolist()
        assert r.n_delays == len(delays)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            if not delays:
                assert value is None
                continue
            first, last = bisect.bisect_left(delays, value) + 1, bisect.bisect_right(delays, value)
            want, slack = math.ceil(q * len(delays)), max(1, 0.02 * len(delays))
            assert first <= last and first - slack <= want <= last + slack
        routes = duck(data, f"SELECT count(DISTINCT (origin, dest)) AS n {inside} AND origin <> '' AND dest <> ''").n[0]
        assert abs(r.est_routes - routes) <= max(1, 0.05 * routes)
