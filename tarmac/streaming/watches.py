"""Streaming jobs that know when something is over: hours, silences, bursts and partners.

Time is told by the messages themselves (``ts``).  Two jobs keep what is still open in
a small table that each batch hands to the next (``CarriedTable``), so that a message
which is read late is still counted, and closed items take no room.  The matching job
leaves this to Spark's own join state, which a watermark clears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import all_present, minute_of
from tarmac.functions.parsing import empty_to_null, parse_clock, parse_date, split_fields
from tarmac.streaming.jobs import StreamOutput, run_job, topic_rows, unique_messages
from tarmac.streaming.tables import AppendTable, CarriedTable, SnapshotTable

HOUR = ["airport", "flight_date", "hour"]
LATE_AFTER_DAYS = 14
SILENT_AFTER_DAYS = 30
MATCH_WITHIN_DAYS = 7
BURST_PAUSE = "15 minutes"
DISORDER = "1 hour"   # how far behind the newest message the matching job still accepts one


def _after(ts: Column, days: float) -> Column:
    """A number of times 24 hours later, whatever the clocks do."""
    return F.timestamp_micros(F.unix_micros(ts) + int(days * 86_400_000_000))


def _time(batch: DataFrame, before: DataFrame | None):
    """The latest time told by a batch or by those before it."""
    times = [df.agg(F.max(c)).first()[0] for df, c in ((batch, "ts"), (before, "clock")) if df is not None]
    return max((t for t in times if t is not None), default=None)


# --- departures per hour -----------------------------------------------------------

def start_hourly_traffic(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                         trigger: dict | None = None, late_after: float = LATE_AFTER_DAYS) -> StreamingQuery:
    """Count departures per airport and hour from the legs topic.

    A message published more than ``late_after`` days after the departure is late
    and goes to ``out.extra['late']``.  An hour is published to ``out.table`` when
    time has passed the last moment at which a message for it is not late; until
    then its count is carried.  Should a message in time be read after that, it is
    published as a further row of its hour, so the sum is right in any order.
    """
    legs = messages.where(F.col("topic") == "legs")
    f = split_fields("line")
    kept = [c for c in ("msg_id", "topic") if c in messages.columns]
    rows = legs.select(*kept, "ts", empty_to_null(F.get(f, 4)).alias("airport"), parse_date(F.get(f, 0)).alias("flight_date"),
                       parse_clock(F.get(f, 1)).alias("departs")).dropna(subset=["airport", "flight_date", "departs"])
    departure = F.timestamp_seconds(minute_of("flight_date", "departs") * 60)
    rows = unique_messages(rows.select(
        *kept, "ts", "airport", "flight_date", F.floor(F.col("departs") / 100).cast("int").alias("hour"),
        (F.col("ts") > _after(departure, late_after)).alias("late")))

    generation = out.generation(spark)
    published, late = AppendTable(out.table, generation), AppendTable(out.extra["late"], generation)
    open_hours = CarriedTable(out.extra["open"], generation)
    closes = _after(F.timestamp_seconds(minute_of("flight_date", F.col("hour") * 100 + 59) * 60), late_after)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch.persist()
        try:
            if batch.isEmpty():
                return
            late.append(batch.where("late").drop("late"), batch_id)
            counts = batch.where("not late").groupBy(*HOUR).agg(F.count("*").alias("n_departures"))
            before = open_hours.before(spark_, batch_id)
            clock = F.lit(_time(batch, before))
            if before is not None:
                counts = counts.unionByName(before.drop("clock")).groupBy(*HOUR).agg(
                    F.sum("n_departures").alias("n_departures"))
            published.append(counts.where(closes < clock), batch_id)
            open_hours.replace(counts.where(closes >= clock).withColumn("clock", clock), batch_id)
        finally:
            batch.unpersist()

    return run_job(spark, rows, "append", handle, out.checkpoint, trigger, "hourly_traffic")


def hourly_traffic(spark: SparkSession, out: StreamOutput) -> DataFrame | None:
    """All hours so far, open ones included: ``airport, flight_date, hour, n_departures, n_late``."""
    late = AppendTable(out.extra["late"]).current(spark)
    if late is None:
        return None
    parts = [late.select(*HOUR, F.lit(0).cast("long").alias("n_departures"), F.lit(1).cast("long").alias("n_late"))]
    for table in (AppendTable(out.table), CarriedTable(out.extra["open"])):
        counts = table.current(spark)
        if counts is not None:
            parts.append(counts.select(*HOUR, "n_departures", F.lit(0).cast("long").alias("n_late")))
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*HOUR).agg(F.sum("n_departures").alias("n_departures"), F.sum("n_late").alias("n_late"))


# --- silent routes -----------------------------------------------------------------

def start_silent_routes(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                        trigger: dict | None = None, silent_after: float = SILENT_AFTER_DAYS) -> StreamingQuery:
    """Append an alert for each route without a message for ``silent_after`` days.

    The last message of every route is carried until an alert is raised or the next
    message comes.  Messages without a route tell the time as well.  Batches must
    come in the order of time; within a batch the order doesn't matter.
    """
    f = split_fields("line")
    kept = [c for c in ("msg_id", "topic") if c in messages.columns]
    rows = unique_messages(messages.where(F.col("topic") == "routes").select(
        *kept, "ts", empty_to_null(F.get(f, 0)).alias("origin"), empty_to_null(F.get(f, 1)).alias("dest")))
    generation = out.generation(spark)
    alerts, watched = AppendTable(out.table, generation), CarriedTable(out.extra["watched"], generation)
    route = ["origin", "dest"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch.persist()
        try:
            if batch.isEmpty():
                return
            before = watched.before(spark_, batch_id)
            clock = F.lit(_time(batch, before))
            # Silences last for days, so a day's first and last message tell all.
            ends = batch.dropna(subset=route).groupBy(*route, F.floor(F.unix_micros("ts") / 86_400_000_000)).agg(
                F.array_distinct(F.array(F.min("ts"), F.max("ts"))).alias("ends"))
            seen = ends.select(*route, F.explode("ends").alias("last_seen"))
            if before is not None:
                seen = seen.unionByName(before.select(*route, "last_seen")).distinct()
            after = F.lead("last_seen").over(Window.partitionBy(*route).orderBy("last_seen"))
            seen = seen.select(*route, "last_seen", _after(F.col("last_seen"), silent_after).alias("alert_at"),
                               after.alias("next")).withColumn("silent", F.coalesce("next", clock) > F.col("alert_at"))
            alerts.append(seen.where("silent").select(*route, "last_seen", "alert_at"), batch_id)
            watched.replace(seen.where("next is null and not silent").select(
                *route, "last_seen", clock.alias("clock")), batch_id)
        finally:
            batch.unpersist()

    return run_job(spark, rows, "append", handle, out.checkpoint, trigger, "silent_routes")


# --- bursts ------------------------------------------------------------------------

def start_feed_bursts(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                      trigger: dict | None = None, pause: str = BURST_PAUSE) -> StreamingQuery:
    """Keep each topic's bursts of messages: runs without a longer pause than ``pause``.

    A message that is read late may join two bursts, so none is ever final.
    """
    rows = unique_messages(messages.select(*[c for c in ("msg_id", "topic", "ts") if c in messages.columns]))
    bursts = rows.groupBy("topic", F.session_window("ts", pause)).agg(
        F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"), F.count("*").alias("n_messages"))
    table = SnapshotTable(out.table, out.generation(spark))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch.select("topic", "burst_start", "burst_end", "n_messages"), batch_id)

    return run_job(spark, bursts, "complete", handle, out.checkpoint, trigger, "feed_bursts")


# --- matched messages --------------------------------------------------------------

MATCH_KEYS = ["flight_date", "crs_dep_time", "carrier", "origin", "dest"]


def start_matched_messages(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                           trigger: dict | None = None, within: int = MATCH_WITHIN_DAYS) -> StreamingQuery:
    """Append one row per pair of a legs and a delays message about the same flight.

    Partners are published at most ``within`` days apart.  A message without any is
    appended once time has passed that limit; Spark then drops it from the join's
    state.  Messages must arrive roughly in order of time: one that is more than
    ``DISORDER`` behind the newest may be dropped.  Copies arrive with equal ``ts``,
    so their ids are forgotten as time goes on, too.
    """
    def side(topic: str, prefix: str, measures: dict[str, str]) -> DataFrame:
        rows = topic_rows(messages.withWatermark("ts", DISORDER), topic, ["msg_id", "ts"])
        # A streaming join takes missing keys for equal, so such messages get a key of their own.
        flight = F.when(all_present(["carrier", "origin", "dest"]) & F.col("flight_date").isNotNull()
                        & F.col("crs_dep_time").isNotNull(), F.concat_ws(",", *MATCH_KEYS))
        return rows.select(F.col("msg_id").alias(f"{prefix}_msg_id"), F.col("ts").alias(f"{prefix}_ts"),
                           F.coalesce(flight, F.concat(F.lit(prefix), "msg_id")).alias(f"{prefix}_flight"),
                           *[F.col(k).alias(f"{prefix}_{k}") for k in MATCH_KEYS],
                           *[F.col(c).alias(name) for c, name in measures.items()])

    legs = side("legs", "leg", {"flight_num": "flight_num", "arr_delay": "leg_arr_delay"})
    delays = side("delays", "delay", {"dep_delay": "dep_delay", "arr_delay": "arr_delay"})
    limit = F.expr(f"interval {within * 24} hours")
    same = (F.col("leg_flight") == F.col("delay_flight")) & F.col("delay_ts").between(
        F.col("leg_ts") - limit, F.col("leg_ts") + limit)
    pairs = legs.join(delays, same, "full_outer").select(
        "leg_msg_id", "delay_msg_id", *[F.coalesce(f"leg_{k}", f"delay_{k}").alias(k) for k in MATCH_KEYS],
        "flight_num", "leg_arr_delay", "dep_delay", "arr_delay")
    table = AppendTable(out.table, out.generation(spark))
    return run_job(spark, pairs, "append", table.append, out.checkpoint, trigger, "matched_messages")
