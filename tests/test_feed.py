"""Topic-message decoding and line extracts agree with their SQL statements."""

import pytest

from tarmac.plans import feed as feed_plans
from tarmac.schema import FEED_SCHEMA
from tarmac.sources import feed
from tests.oracle import assert_same

CASES = [
    (feed_plans.decode_flight_lines, feed_plans.DECODE_FLIGHT_LINES_SQL),
    (feed_plans.quarantine_bad_lines, feed_plans.QUARANTINE_BAD_LINES_SQL),
    (feed_plans.airport_traffic_from_routes, feed_plans.AIRPORT_TRAFFIC_FROM_ROUTES_SQL),
    (feed_plans.delay_lines_extract, feed_plans.DELAY_LINES_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _messages(spark, rows):
    import datetime
    ts = datetime.datetime(2008, 1, 1)
    return spark.createDataFrame([(i + 1, t, ts, line) for i, (t, line) in enumerate(rows)],
                                 FEED_SCHEMA)


def test_bad_lines_by_rule(spark):
    rows = [
        ("legs", "2008-02-28,0905,AA,0412,ORD,DEN,-3.00"),       # clean
        ("legs", "2008-02-28,0905,AA,0412,ORD,DEN,-3.00,junk"),  # extra field: clean
        ("legs", "2008-02-28,0905,AA,0412,ORD,DEN,"),            # empty delay: clean
        ("legs", "2008-02-28,0905,AA,0412,ORD"),                 # short
        ("legs", "2008-2-28,0905,AA,0412,ORD,DEN,1.00"),         # bad date form
        ("legs", "2008-02-30,0905,AA,0412,ORD,DEN,1.00"),        # not a real date
        ("delays", "2008-02-28,3,0905,AA,ORD,DEN,NaN,1.00"),     # NaN
        ("delays", "2008-02-28,3,0905,AA,ORD,DEN,1,5,1.00"),     # 1,5 shifts fields, all parse
        ("delays", "2008-02-28,3,0905,AA,ORD,DEN,n/a,1.00"),     # n/a
        ("routes", ""),                                          # empty line
        ("routes", "ORD"),                                       # one field: short
        ("routes", "ORD,DEN"),                                   # clean
    ]
    bad = {r.msg_id for r in feed.quarantine_bad_lines(_messages(spark, rows)).collect()}
    assert bad == {4, 5, 6, 7, 9, 10, 11}


def test_decode_nulls_bad_fields(spark):
    rows = [("delays", "2008-02-28,9,0720,AA,ORD,DEN,NaN,-14.00")]
    (r,) = feed.decode_flight_lines(_messages(spark, rows)).collect()
    assert r.day_of_week == 9 and r.crs_dep_time == 720
    assert r.dep_delay is None and r.arr_delay == -14.0
    assert r.n_fields == 8 and r.flight_num is None


def test_repeated_message_counts_once(spark):
    import datetime
    ts = datetime.datetime(2008, 1, 1)
    df = spark.createDataFrame([(1, "routes", ts, "ORD,DEN"), (1, "routes", ts, "ORD,DEN"),
                                (2, "routes", ts, ",DEN")], FEED_SCHEMA)
    from tarmac.operators.traffic import airport_traffic
    got = {r.airport: r.n_flights for r in
           airport_traffic(feed.route_endpoints(feed.distinct_messages(df))).collect()}
    assert got == {"ORD": 1, "DEN": 2}


@pytest.mark.parametrize("layout", ["routes", "legs", "delays", "extract"])
def test_lines_round_trip_through_every_layout(spark, odd, scratch, layout):
    import os
    from pyspark.sql import functions as F
    from tarmac.schema import LAYOUTS
    from tarmac.sinks.text import write_flights
    flights = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    # Rows a line can carry unchanged: codes without commas, no empty codes.
    fields = LAYOUTS[layout]
    keep = flights
    for name in fields:
        if name in ("carrier_alt", "carrier", "flight_num", "origin", "dest"):
            keep = keep.where(F.col(name).isNull() | ((F.col(name) != "")
                                                     & ~F.col(name).contains(",")))
    keep = keep.select(*fields)
    out = os.path.join(scratch, layout)
    write_flights(keep, out, layout)
    back = feed.read_flight_lines(spark, out, layout)
    assert back.where("bad").count() == 0
    expected = keep
    for name in ("dep_delay", "arr_delay"):
        if name in fields:
            expected = expected.withColumn(name, F.when(~F.isnan(name), F.col(name)))
    got = back.select(*fields)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_layout_reader_flags_bad_lines(spark, scratch):
    import os
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("2008-01-01,0905,AA,12,ORD,DEN,-3.00\n2008-01-01,0905,AA\n2008-13-01,0905,AA,12,ORD,DEN,1\n")
    rows = feed.read_flight_lines(spark, folder, "legs").collect()
    assert sorted((r.n_fields, r.bad) for r in rows) == [(3, True), (7, False), (7, True)]
    good = [r for r in rows if not r.bad][0]
    assert (good.crs_dep_time, good.flight_num, good.arr_delay) == (905, "12", -3.0)


def test_published_messages_read_back_in_their_layout(spark, sf001, scratch):
    import os
    from tarmac.sinks.text import publish_flights
    flights = spark.read.parquet(os.path.join(sf001, "flight_records.parquet"))
    out = os.path.join(scratch, "topic")
    publish_flights(flights, "routes", "text", path=out)
    publish_flights(flights, "routes", "text", path=out)  # a second publish appends
    back = feed.read_flight_lines(spark, out, "routes")
    assert back.count() == 2 * flights.count()
