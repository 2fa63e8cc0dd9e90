"""Jobs that close hours, silences, bursts and partners, also over several batches."""

import datetime
import random

import pytest

from tarmac.plans import streams
from tarmac.schema import FEED_SCHEMA
from tarmac.sources.feed import read_feed_stream
from tarmac.streaming import watches
from tarmac.streaming.jobs import StreamOutput
from tarmac.streaming.tables import AppendTable, CarriedTable, SnapshotTable
from tests.oracle import assert_same, rows_of_spark

CASES = [
    (streams.stream_hourly_traffic, streams.STREAM_HOURLY_TRAFFIC_SQL),
    (streams.stream_silent_routes, streams.STREAM_SILENT_ROUTES_SQL),
    (streams.feed_bursts, streams.FEED_BURSTS_SQL),
    (streams.stream_matched_messages, streams.STREAM_MATCHED_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_stream_matches_sql(spark, request, job, sql, folder):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), data, sql)


def feed_in_steps(spark, scratch, start, out, steps):
    """Run a job once for each list of messages, as if it had been stopped in between."""
    for rows in steps:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        query = start(spark, read_feed_stream(spark, f"{scratch}/feed"), out, {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None


def output(scratch, **extra):
    return StreamOutput(f"{scratch}/table", f"{scratch}/checkpoint", extra={k: f"{scratch}/{k}" for k in extra})


def ts(day, minute=0):
    return datetime.datetime(2008, 1, 1) + datetime.timedelta(days=day, minutes=minute)


def leg(i, at, flight="2008-01-03,0720", airport="AAA"):
    return i, "legs", at, f"{flight},XX,1,{airport},BBB,0.00"


def test_hours_close_and_count_in_any_order(spark, scratch):
    out = output(scratch, late=1, open=1)
    last = ts(16, 7 * 60 + 20)  # 14 days after departure
    steps = [[leg(1, ts(2)), leg(2, last), leg(2, last)],
             [leg(3, last + datetime.timedelta(microseconds=1)), leg(4, ts(30), "2008-01-30,2359")],
             [leg(5, ts(3)), leg(1, ts(2)), leg(6, ts(3), "2008-01-30,2359", "CCC")]]
    feed_in_steps(spark, scratch, watches.start_hourly_traffic, out, steps)
    day, later = datetime.date(2008, 1, 3), datetime.date(2008, 1, 30)
    assert sorted(map(tuple, watches.hourly_traffic(spark, out).collect())) == [
        ("AAA", day, 7, 3, 1), ("AAA", later, 23, 1, 0), ("CCC", later, 23, 1, 0)]
    published = AppendTable(out.table).current(spark)
    assert sorted(r.n_departures for r in published.collect()) == [1, 2]  # one came after the hour was published
    assert {r.flight_date for r in CarriedTable(out.extra["open"]).current(spark).collect()} == {later}


def test_each_silence_gives_one_alert(spark, scratch):
    def route(i, at, line="AAA,BBB"):
        return i, "routes", at, line

    out = output(scratch, watched=1)
    feed_in_steps(spark, scratch, watches.start_silent_routes, out, [
        [route(1, ts(0)), route(2, ts(0)), route(3, ts(30)), route(4, ts(0), "BBB,AAA")],
        [route(5, ts(30, 1), ",AAA")],                      # tells the time only
        [route(6, ts(61)), route(4, ts(0), "BBB,AAA")],     # the second is a copy
        [route(7, ts(70), "CCC,DDD")], [route(8, ts(91), "CCC,DDD")], [route(9, ts(91, 1), "CCC,DDD")]])
    assert sorted((r.origin, r.last_seen) for r in AppendTable(out.table).current(spark).collect()) == [
        ("AAA", ts(30)), ("AAA", ts(61)), ("BBB", ts(0))]


def test_late_messages_join_bursts(spark, scratch):
    rng = random.Random(2)
    rows = [(i, rng.choice("ab"), ts(0, rng.randrange(900)), "") for i in range(90)]
    out = output(scratch)
    feed_in_steps(spark, scratch, watches.start_feed_bursts, out, [rows[:30], rows[30:60], rows[20:]])
    once = output(f"{scratch}/once")
    feed_in_steps(spark, f"{scratch}/once", watches.start_feed_bursts, once, [rows])
    stepwise, whole = (sorted(rows_of_spark(SnapshotTable(o.table).current(spark))) for o in (out, once))
    assert stepwise == whole and sum(r[3] for r in whole) == 90
    starts = {}
    for _, topic, at, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        seen = starts.setdefault(topic, [])
        if not seen or at - seen[-1][1] > datetime.timedelta(minutes=15):
            seen.append([at, at])
        seen[-1][1] = at
    assert len(whole) == sum(map(len, starts.values()))


def test_messages_wait_for_partners_across_restarts(spark, scratch):
    def delay(i, at, flight="2008-01-03,4,0720", airport="AAA"):
        return i, "delays", at, f"{flight},XX,{airport},BBB,5.00,6.00"

    out = output(scratch)
    steps = [[leg(1, ts(0)), leg(2, ts(0), airport="CCC"), delay(3, ts(0), airport="DDD")],
             [delay(4, ts(7)), leg(9, ts(7), airport="")],
             [leg(5, ts(20), airport="EEE"), delay(6, ts(20), airport="FFF")],
             [leg(7, ts(21), airport="EEE"), delay(8, ts(21), airport="FFF")]]
    feed_in_steps(spark, scratch, watches.start_matched_messages, out, steps[:2])
    pairs = {(r.leg_msg_id, r.delay_msg_id) for r in AppendTable(out.table).current(spark).collect()}
    assert pairs == {(1, 4)}  # the others may still find a partner
    feed_in_steps(spark, scratch, watches.start_matched_messages, out, steps[2:])
    rows = AppendTable(out.table).current(spark).collect()
    assert sorted((r.leg_msg_id or 0, r.delay_msg_id or 0) for r in rows) == [(0, 3), (1, 4), (2, 0), (9, 0)]
