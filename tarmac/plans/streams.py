"""Streaming jobs run to completion over the stored message table.

Each function starts the job with an ``availableNow`` trigger over the
message table (treated as the topic), waits until every message present at
start has been processed, and returns the table the job keeps current.
Outputs and checkpoints go to a fresh folder under the shared checkpoint
root.  Long-running deployments use ``tarmac.streaming.jobs`` directly with
the default 10-second refresh.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import itineraries as itin
from tarmac.plans.archives import legs_publish
from tarmac.schema import BEST_LEG_KEY, FEED_SCHEMA, FLIGHT_FIELDS, RAW_HEADERS
from tarmac.session import work_dir
from tarmac.sinks.storage import materialize
from tarmac.sinks.text import write_lines
from tarmac.sources.feed import read_feed_stream, read_text_stream
from tarmac.sources.tables import table_path, trip_requests
from tarmac.streaming import archives, jobs, watches
from tarmac.streaming.tables import AppendTable, ChangeLogTable, SnapshotTable

CATCH_UP = {"availableNow": True}


def _outputs(spark: SparkSession, name: str, report: bool = False, **extra) -> jobs.StreamOutput:
    root = work_dir(spark, name)
    return jobs.StreamOutput(table=f"{root}/table", checkpoint=f"{root}/checkpoint",
                             report=f"{root}/report" if report else None,
                             extra={k: f"{root}/{v}" for k, v in extra.items()})


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "feed_lines"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def stream_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running departures-plus-arrivals per airport from the route topic."""
    out = _outputs(spark, "stream-airport-traffic")
    _run(jobs.start_airport_traffic(spark, _messages(spark, data_dir), out, CATCH_UP))
    cur = ChangeLogTable(out.table, ["airport"]).current(spark)
    return cur if cur is not None else _empty(spark, "airport string, n_flights long")


def stream_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest airports after the whole route topic."""
    out = _outputs(spark, "stream-top-airports", report=True)
    _run(jobs.start_top_airports(spark, _messages(spark, data_dir), out, trigger=CATCH_UP))
    cur = SnapshotTable(out.table).current(spark)
    return cur if cur is not None else _empty(spark, "rank int, airport string, n_flights long")


def stream_weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per weekday from the delays topic, all seven days."""
    out = _outputs(spark, "stream-weekday", report=True)
    _run(jobs.start_weekday_arrival_delay(spark, _messages(spark, data_dir), out, CATCH_UP))
    cur = SnapshotTable(out.table).current(spark)
    return cur if cur is not None else _empty(
        spark, "day_of_week int, day_name string, avg_delay double")


def _mean_stream(spark, data_dir, start, name, keys):
    out = _outputs(spark, name, report=True)
    _run(start(spark, _messages(spark, data_dir), out, CATCH_UP))
    cur = ChangeLogTable(out.table, keys).current(spark)
    if cur is None:
        return _empty(spark, ", ".join(f"{k} string" for k in keys) + ", avg_delay double")
    return cur


def stream_origin_carrier_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean departure delay per origin and carrier from the delays topic."""
    return _mean_stream(spark, data_dir, jobs.start_origin_carrier_departure_delay,
                        "stream-origin-carrier", ["origin", "carrier"])


def stream_route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean departure delay per directed route from the delays topic."""
    return _mean_stream(spark, data_dir, jobs.start_route_departure_delay,
                        "stream-route-departure", ["origin", "dest"])


def stream_route_carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean arrival delay per route and carrier from the delays topic."""
    return _mean_stream(spark, data_dir, jobs.start_route_carrier_arrival_delay,
                        "stream-route-carrier", ["origin", "dest", "carrier"])


def _stream_best_legs_table(spark: SparkSession, data_dir: str,
                            wanted: DataFrame | None = None) -> DataFrame | None:
    out = _outputs(spark, "stream-best-legs")
    _run(jobs.start_best_legs(spark, _messages(spark, data_dir), out, CATCH_UP))
    return ChangeLogTable(out.table, BEST_LEG_KEY).current(spark, wanted)


_LEG_SCHEMA = ("flight_date date, origin string, dest string, ampm string, crs_dep_time int, "
               "carrier string, flight_num string, arr_delay double")


def stream_best_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running best leg per date, route and half-day from the legs topic."""
    cur = _stream_best_legs_table(spark, data_dir)
    return cur if cur is not None else _empty(spark, _LEG_SCHEMA)


LIVE_COLUMNS = [
    "request_id", "found", "total_delay", "leg1_dep_time", "leg1_carrier", "leg1_flight_num",
    "leg1_arr_delay", "leg2_date", "leg2_dep_time", "leg2_carrier", "leg2_flight_num",
    "leg2_arr_delay",
]


def live_itinerary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip requests answered against the best-leg table the stream keeps."""
    requests = trip_requests(spark, data_dir)
    best = _stream_best_legs_table(spark, data_dir, itin.needed_leg_keys(requests))
    # Both legs of a trip look their keys up, so the few legs needed are stored once.
    best = _empty(spark, _LEG_SCHEMA) if best is None else materialize(spark, best, "live-legs")
    return itin.find_itineraries(best, requests).select(*LIVE_COLUMNS)


def stream_ingest_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every distinct message that decodes cleanly."""
    out = _outputs(spark, "stream-ingest", quarantine="quarantine")
    _run(jobs.start_ingest(spark, _messages(spark, data_dir), out, CATCH_UP))
    good = AppendTable(out.table).current(spark)
    if good is not None:
        return good
    fields = ", ".join(f"{n} {t}" for n, t in FLIGHT_FIELDS)
    return _empty(spark, f"msg_id long, topic string, ts timestamp, {fields}")


def stream_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: distinct messages received and how many fail to decode."""
    out = _outputs(spark, "stream-rejects")
    _run(jobs.start_line_rejects(spark, _messages(spark, data_dir), out, CATCH_UP))
    cur = ChangeLogTable(out.table, ["topic"]).current(spark)
    return cur if cur is not None else _empty(spark, "topic string, n_messages long, n_bad long")


def stream_best_leg_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log the streaming job appends: every legs message that was
    a new best leg for its key when it arrived."""
    out = _outputs(spark, "stream-best-leg-changes")
    _run(jobs.start_best_leg_changes(spark, _messages(spark, data_dir), out, CATCH_UP))
    log = AppendTable(out.table).current(spark)
    return log if log is not None else _empty(spark, jobs.CHANGE_SCHEMA)


def published_best_legs(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    """Best legs that the streaming job finds in one year's published archive flights.

    Every flight of the archives is published as a text message without a key,
    and the job builds its table and its report from these messages alone.
    """
    topic = work_dir(spark, "published-legs")
    write_lines(legs_publish(spark, data_dir, year), topic)
    out = _outputs(spark, "published-best-legs", report=True)
    _run(jobs.start_best_legs(spark, read_text_stream(spark, topic, "legs"), out, CATCH_UP))
    cur = ChangeLogTable(out.table, BEST_LEG_KEY).current(spark)
    return cur if cur is not None else _empty(spark, _LEG_SCHEMA)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per airport and hour from the legs topic, with those reported too late."""
    out = _outputs(spark, "stream-hourly", late="late", open="open")
    _run(watches.start_hourly_traffic(spark, _messages(spark, data_dir), out, CATCH_UP))
    found = watches.hourly_traffic(spark, out)
    return found if found is not None else _empty(
        spark, "airport string, flight_date date, hour int, n_departures long, n_late long")


def stream_silent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for every 30 days without a message on a route that used to have some."""
    out = _outputs(spark, "stream-silent", watched="watched")
    _run(watches.start_silent_routes(spark, _messages(spark, data_dir), out, CATCH_UP))
    alerts = AppendTable(out.table).current(spark)
    return alerts if alerts is not None else _empty(
        spark, "origin string, dest string, last_seen timestamp, alert_at timestamp")


def feed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's messages in bursts without a pause of more than 15 minutes."""
    out = _outputs(spark, "feed-bursts")
    _run(watches.start_feed_bursts(spark, _messages(spark, data_dir), out, CATCH_UP))
    bursts = SnapshotTable(out.table).current(spark)
    return bursts if bursts is not None else _empty(
        spark, "topic string, burst_start timestamp, burst_end timestamp, n_messages long")


def stream_matched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs and delays messages about the same flight in one row, and those without a partner.

    The last messages still wait for a partner when the table ends.  A closing
    message on each topic, far in the future, tells the job that none will come.
    """
    out = _outputs(spark, "stream-matched", closing="closing")
    closing = _empty(spark, FEED_SCHEMA)
    closing.write.parquet(out.extra["closing"])

    def run() -> None:
        messages = _messages(spark, data_dir).unionByName(read_feed_stream(spark, out.extra["closing"]))
        _run(watches.start_matched_messages(spark, messages, out, CATCH_UP))

    run()
    end = datetime.datetime(9000, 1, 1)
    spark.createDataFrame([(-1, "legs", end, ""), (-2, "delays", end, "")], FEED_SCHEMA).write.mode(
        "append").parquet(out.extra["closing"])
    run()
    return AppendTable(out.table).current(spark)


def raw_archive_table(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """One table with every column of the archives as text, filled as archives land."""
    out = _outputs(spark, "raw-archives", skipped="skipped")
    files = archives.read_archive_stream(spark, table_path(data_dir, "archive_files"), years)
    _run(archives.start_raw_archive_table(spark, files, out, CATCH_UP))
    rows = archives.raw_archive_rows(spark, out)
    return rows if rows is not None else _empty(spark, "path string, entry_no int, row_no long, " + ", ".join(
        f"{h} string" for h in RAW_HEADERS))


# --- the same final tables in SQL over the stored messages --------------------------

def _stream_sql():
    from tarmac.plans.feed import AIRPORT_TRAFFIC_FROM_ROUTES_SQL, DECODED_MESSAGES_SQL
    r2 = "floor(({x}) * 100 + 0.5) / 100"
    code = "({c} IS NOT NULL AND {c} <> '')"
    num = "({c} IS NOT NULL AND NOT isnan({c}))"

    def mean(keys, measure):
        conds = " AND ".join([code.format(c=k) for k in keys] + [num.format(c=measure)])
        k = ", ".join(keys)
        return (f"SELECT {k}, {r2.format(x=f'avg({measure})')} AS avg_delay "
                f"FROM ({DECODED_MESSAGES_SQL}) d WHERE topic = 'delays' AND {conds} GROUP BY {k}")

    legs = f"""
SELECT flight_date, origin, dest, ampm, crs_dep_time, carrier, flight_num, arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_date, origin, dest, ampm
                               ORDER BY arr_delay, crs_dep_time, carrier, flight_num) AS rn
  FROM (SELECT *, CASE WHEN crs_dep_time <= 1200 THEN 'B' ELSE 'A' END AS ampm
        FROM ({DECODED_MESSAGES_SQL}) d
        WHERE topic = 'legs' AND flight_date IS NOT NULL AND crs_dep_time IS NOT NULL
          AND {code.format(c='carrier')} AND {code.format(c='flight_num')}
          AND {code.format(c='origin')} AND {code.format(c='dest')} AND {num.format(c='arr_delay')}) c) r
WHERE rn = 1"""
    matched_keys = " AND ".join(f"l.{k} = d.{k}" for k in watches.MATCH_KEYS)
    either = ", ".join(f"coalesce(l.{k}, d.{k}) AS {k}" for k in watches.MATCH_KEYS)
    days = "['MONDAY','TUESDAY','WEDNESDAY','THURSDAY','FRIDAY','SATURDAY','SUNDAY']"
    return {
        "stream_airport_traffic": AIRPORT_TRAFFIC_FROM_ROUTES_SQL,
        "stream_top_airports": f"""
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, airport) AS INTEGER) AS rank, airport, n_flights
FROM ({AIRPORT_TRAFFIC_FROM_ROUTES_SQL}) t ORDER BY n_flights DESC, airport LIMIT 10""",
        "stream_weekday_arrival_delay": f"""
SELECT CAST(d.day_of_week AS INTEGER) AS day_of_week, {days}[d.day_of_week] AS day_name,
       coalesce(m.avg_delay, 0.0) AS avg_delay
FROM range(1, 8) AS d(day_of_week) LEFT JOIN (
  SELECT day_of_week, {r2.format(x='avg(arr_delay)')} AS avg_delay FROM ({DECODED_MESSAGES_SQL}) x
  WHERE topic = 'delays' AND day_of_week BETWEEN 1 AND 7 AND {num.format(c='arr_delay')}
  GROUP BY day_of_week) m ON m.day_of_week = d.day_of_week""",
        "stream_origin_carrier_departure_delay": mean(["origin", "carrier"], "dep_delay"),
        "stream_route_departure_delay": mean(["origin", "dest"], "dep_delay"),
        "stream_route_carrier_arrival_delay": mean(["origin", "dest", "carrier"], "arr_delay"),
        "stream_best_legs": legs,
        "live_itinerary_lookup": f"""
WITH best AS ({legs})
SELECT r.request_id, (b.arr_delay IS NOT NULL AND a.arr_delay IS NOT NULL) AS found,
  CASE WHEN b.arr_delay IS NOT NULL AND a.arr_delay IS NOT NULL THEN b.arr_delay + a.arr_delay END AS total_delay,
  CASE WHEN a.arr_delay IS NOT NULL THEN b.crs_dep_time END AS leg1_dep_time,
  CASE WHEN a.arr_delay IS NOT NULL THEN b.carrier END AS leg1_carrier,
  CASE WHEN a.arr_delay IS NOT NULL THEN b.flight_num END AS leg1_flight_num,
  CASE WHEN a.arr_delay IS NOT NULL THEN b.arr_delay END AS leg1_arr_delay,
  CASE WHEN b.arr_delay IS NOT NULL THEN a.flight_date END AS leg2_date,
  CASE WHEN b.arr_delay IS NOT NULL THEN a.crs_dep_time END AS leg2_dep_time,
  CASE WHEN b.arr_delay IS NOT NULL THEN a.carrier END AS leg2_carrier,
  CASE WHEN b.arr_delay IS NOT NULL THEN a.flight_num END AS leg2_flight_num,
  CASE WHEN b.arr_delay IS NOT NULL THEN a.arr_delay END AS leg2_arr_delay
FROM trip_requests r
LEFT JOIN best b ON b.ampm = 'B' AND b.origin = r.origin AND b.dest = r.stopover AND b.flight_date = r.flight_date
LEFT JOIN best a ON a.ampm = 'A' AND a.origin = r.stopover AND a.dest = r.dest AND a.flight_date = r.flight_date + 2""",
        "stream_ingest_flight_lines": f"""
SELECT msg_id, topic, ts, flight_date, day_of_week, crs_dep_time, carrier_alt, carrier, flight_num,
       origin, dest, dep_delay, arr_delay
FROM ({DECODED_MESSAGES_SQL}) d WHERE NOT bad""",
        "stream_matched_messages": f"""
WITH rows AS (SELECT m.*, t.ts FROM ({DECODED_MESSAGES_SQL}) m
              JOIN (SELECT DISTINCT msg_id, ts FROM feed_lines) t ON t.msg_id = m.msg_id)
SELECT l.msg_id AS leg_msg_id, d.msg_id AS delay_msg_id, {either}, l.flight_num,
       l.arr_delay AS leg_arr_delay, d.dep_delay, d.arr_delay
FROM (SELECT * FROM rows WHERE topic = 'legs') l FULL JOIN (SELECT * FROM rows WHERE topic = 'delays') d
  ON {matched_keys} AND abs(epoch_us(l.ts) - epoch_us(d.ts)) <= 7 * 86400000000""",
        "stream_line_rejects": f"""
SELECT topic, count(*) AS n_messages, count(*) FILTER (WHERE bad) AS n_bad
FROM ({DECODED_MESSAGES_SQL}) d GROUP BY topic""",
    }


_LEGS_ONCE = """
SELECT DISTINCT msg_id, ts, string_split(line, ',') AS f FROM feed_lines WHERE topic = 'legs'"""
STREAM_HOURLY_TRAFFIC_SQL = f"""
SELECT airport, flight_date, CAST(clock // 100 AS INTEGER) AS hour,
       count(*) FILTER (WHERE NOT late) AS n_departures, count(*) FILTER (WHERE late) AS n_late
FROM (SELECT *, epoch_us(ts) > epoch_us(flight_date + to_minutes(clock // 100 * 60 + clock % 100)) + 14 * 86400000000 AS late
      FROM (SELECT ts, f[5] AS airport, CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS flight_date,
                   TRY_CAST(f[2] AS INTEGER) AS clock
            FROM ({_LEGS_ONCE}) WHERE regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND regexp_full_match(f[2], '[+-]?[0-9]+')) t
      WHERE airport <> '' AND flight_date IS NOT NULL AND clock BETWEEN 0 AND 2359 AND clock % 100 < 60) d
GROUP BY ALL"""
STREAM_SILENT_ROUTES_SQL = """
SELECT origin, dest, last_seen, last_seen + INTERVAL 720 HOUR AS alert_at
FROM (SELECT string_split(line, ',')[1] AS origin, string_split(line, ',')[2] AS dest, ts AS last_seen,
             lead(ts) OVER (PARTITION BY string_split(line, ',')[1], string_split(line, ',')[2] ORDER BY ts) AS next,
             (SELECT max(ts) FROM feed_lines WHERE topic = 'routes') AS clock
      FROM (SELECT DISTINCT ts, line FROM feed_lines WHERE topic = 'routes')) t
WHERE origin <> '' AND dest <> '' AND coalesce(next, clock) > last_seen + INTERVAL 720 HOUR"""
FEED_BURSTS_SQL = """
SELECT topic, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS n_messages
FROM (SELECT *, sum(CASE WHEN ts <= before + INTERVAL 15 MINUTE THEN 0 ELSE 1 END)
                  OVER (PARTITION BY topic ORDER BY ts, msg_id) AS burst
      FROM (SELECT *, lag(ts) OVER (PARTITION BY topic ORDER BY ts, msg_id) AS before
            FROM (SELECT DISTINCT msg_id, topic, ts FROM feed_lines)) a) b
GROUP BY topic, burst"""

STREAM_SQL = _stream_sql()
STREAM_AIRPORT_TRAFFIC_SQL = STREAM_SQL["stream_airport_traffic"]
STREAM_TOP_AIRPORTS_SQL = STREAM_SQL["stream_top_airports"]
STREAM_WEEKDAY_ARRIVAL_DELAY_SQL = STREAM_SQL["stream_weekday_arrival_delay"]
STREAM_ORIGIN_CARRIER_DEPARTURE_DELAY_SQL = STREAM_SQL["stream_origin_carrier_departure_delay"]
STREAM_ROUTE_DEPARTURE_DELAY_SQL = STREAM_SQL["stream_route_departure_delay"]
STREAM_ROUTE_CARRIER_ARRIVAL_DELAY_SQL = STREAM_SQL["stream_route_carrier_arrival_delay"]
STREAM_BEST_LEGS_SQL = STREAM_SQL["stream_best_legs"]
LIVE_ITINERARY_LOOKUP_SQL = STREAM_SQL["live_itinerary_lookup"]
STREAM_INGEST_FLIGHT_LINES_SQL = STREAM_SQL["stream_ingest_flight_lines"]
STREAM_LINE_REJECTS_SQL = STREAM_SQL["stream_line_rejects"]
STREAM_MATCHED_MESSAGES_SQL = STREAM_SQL["stream_matched_messages"]
