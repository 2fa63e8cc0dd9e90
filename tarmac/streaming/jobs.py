"""Structured Streaming jobs over topic messages.

Every job reads (msg_id, topic, ts, line) messages, counts each msg_id once,
decodes lines with the same expressions as the batch jobs and applies the
same operator, so a stream's final table equals the batch result over the
same messages.  State never expires (no watermark on flight dates): a
record for an old date still updates its key.  State lives in RocksDB, and
the checkpoint holds offsets and state, so a restart continues where the
last committed micro-batch ended; a fresh checkpoint replays the topic from
the start into a new generation of the output.  Outputs are written in ``foreachBatch`` keyed by the batch id,
so a replayed batch overwrites its own earlier attempt instead of adding to
it.

Message copies are dropped by ``topic`` and ``msg_id`` with state kept for every
id seen.  Messages read without a ``msg_id`` column all count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import all_present, day_name, round2
from tarmac.functions.parsing import split_fields
from tarmac.operators.delays import mean_delay
from tarmac.operators.legs import best_leg_changes, leg_candidates, leg_order_key, pick_best
from tarmac.operators.traffic import airport_traffic, ranked_top
from tarmac.schema import BEST_LEG_COLUMNS, BEST_LEG_KEY, FLIGHT_FIELDS
from tarmac.session import use_rocksdb_state
from tarmac.sources import feed
from tarmac.streaming.tables import (AppendTable, ChangeLogTable, SnapshotReport, SnapshotTable,
                                     claim_generation)

REFRESH = {"processingTime": "10 seconds"}
COMPACT_EVERY = 50


@dataclass
class StreamOutput:
    """Where a job writes: its table, optional text report and checkpoint."""
    table: str
    checkpoint: str
    report: str | None = None
    extra: dict = field(default_factory=dict)

    def generation(self, spark: SparkSession) -> int:
        """The generation of all outputs that belongs to the checkpoint."""
        return claim_generation(spark, self.checkpoint, [
            path for path in (self.table, self.report, *self.extra.values()) if path])


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each message once; without ids every message is one of its own."""
    if "msg_id" not in messages.columns:
        return messages
    return messages.dropDuplicates([c for c in ("topic", "msg_id") if c in messages.columns])


def _present(messages: DataFrame, *names: str) -> list[str]:
    return [n for n in names if n in messages.columns]


def topic_rows(messages: DataFrame, topic: str, copies: list[str] | None = None) -> DataFrame:
    """Decoded flight fields of the distinct messages of one topic.

    Decoding runs before de-duplication (copies decode identically), so the
    shuffle and the de-duplication state see typed fields, not raw lines.
    ``copies`` names columns that tell copies apart from other messages.
    """
    m = messages.where(F.col("topic") == topic)
    rows = feed.decode_messages(m, keep=_present(m, "msg_id", "ts", "topic"))
    return rows.dropDuplicates(copies) if copies else unique_messages(rows)


def run_job(spark: SparkSession, result: DataFrame, mode: str, handler, checkpoint: str,
            trigger: dict | None, name: str | None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler(batch, batch_id)``."""
    use_rocksdb_state(spark)
    writer = (result.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or REFRESH)))
    if name and (trigger or REFRESH).get("processingTime"):
        writer = writer.queryName(name)
    return writer.start()


def _upserting(table: ChangeLogTable, report: SnapshotReport | None = None):
    """foreachBatch handler: upsert changed keys, then refresh the report."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            table.upsert(batch, batch_id)
        finally:
            batch.unpersist()
        spark = batch.sparkSession
        if batch_id and batch_id % COMPACT_EVERY == 0:
            table.compact(spark, batch_id)
        if report is not None:
            current = table.current(spark)
            if report.value not in current.columns:  # several columns make up the value
                current = current.withColumn(report.value, F.concat_ws(",", *[
                    c for c in current.columns if c not in table.keys]))
            report.refresh(spark, current, batch_id)
    return handle


# --- traffic ---------------------------------------------------------------------

def route_counts(messages: DataFrame) -> DataFrame:
    routes = messages.where(F.col("topic") == "routes")
    f = split_fields("line")
    ends = routes.select(*_present(routes, "msg_id"),
                         F.when(F.get(f, 0) != "", F.get(f, 0)).alias("origin"),
                         F.when(F.get(f, 1) != "", F.get(f, 1)).alias("dest"))
    return airport_traffic(unique_messages(ends))


def start_airport_traffic(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running departures-plus-arrivals per airport, upserted each trigger."""
    table = ChangeLogTable(out.table, ["airport"], out.generation(spark))
    return run_job(spark, route_counts(messages), "update", _upserting(table),
                  out.checkpoint, trigger, "airport_traffic")


def start_top_airports(spark: SparkSession, messages: DataFrame, out: StreamOutput, k: int = 10,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running traffic per airport; the k busiest are republished each trigger.

    The aggregation runs in complete mode: its state is one count per airport
    code, and every trigger ranks the whole (small) count table.
    """
    snap = SnapshotTable(out.table, out.generation(spark))
    report = (SnapshotReport(out.report, ["rank"], "n_flights", "airport", out.generation(spark))
              if out.report else None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark_ = batch.sparkSession
        top = ranked_top(batch, k, [F.desc("n_flights"), F.asc("airport")])
        snap.replace(top.select("rank", "airport", "n_flights"), batch_id)
        if report is not None:
            report.refresh(spark_, snap.current(spark_), batch_id)

    return run_job(spark, route_counts(messages), "complete", handle,
                  out.checkpoint, trigger, "top_airports")


# --- means -----------------------------------------------------------------------

def _mean_job(spark, messages, out, keys, measure, trigger, name):
    """Rounded running mean of ``measure`` per ``keys``, kept as sum and count
    so the streamed mean equals the batch mean exactly."""
    rows = topic_rows(messages, "delays")
    used = rows.where(all_present(keys + [measure]))
    sums = used.groupBy(*keys).agg(F.sum(measure).alias("sum_delay"),
                                   F.count(F.lit(1)).alias("n_flights"))
    result = sums.select(*keys, round2(F.col("sum_delay") / F.col("n_flights")).alias("avg_delay"))
    table = ChangeLogTable(out.table, keys, out.generation(spark))
    report = SnapshotReport(out.report, keys, "avg_delay", generation=out.generation(spark)) if out.report else None
    return run_job(spark, result, "update", _upserting(table, report), out.checkpoint,
                  trigger, name)


def start_origin_carrier_departure_delay(spark, messages, out, trigger=None):
    """Running mean departure delay per (origin, carrier) from the delays topic."""
    return _mean_job(spark, messages, out, ["origin", "carrier"], "dep_delay", trigger, "origin_carrier_departure_delay")


def start_route_departure_delay(spark, messages, out, trigger=None):
    """Running mean departure delay per (origin, dest) from the delays topic."""
    return _mean_job(spark, messages, out, ["origin", "dest"], "dep_delay", trigger, "route_departure_delay")


def start_route_carrier_arrival_delay(spark, messages, out, trigger=None):
    """Running mean arrival delay per (origin, dest, carrier) from the delays topic."""
    return _mean_job(spark, messages, out, ["origin", "dest", "carrier"], "arr_delay", trigger, "route_carrier_arrival_delay")


def start_weekday_arrival_delay(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                                trigger: dict | None = None) -> StreamingQuery:
    """Running mean arrival delay per weekday; always all seven days.

    Complete mode over at most seven keys; each trigger adds the seven weekdays
    to the means, so unseen days report 0.0.
    """
    rows = topic_rows(messages, "delays")
    means = mean_delay(rows, ["day_of_week"], "arr_delay")
    snap = SnapshotTable(out.table, out.generation(spark))
    report = (SnapshotReport(out.report, ["day_of_week"], "avg_delay", "day_name", out.generation(spark))
              if out.report else None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        days = spark_.range(1, 8).select(F.col("id").cast("int").alias("day_of_week"),
                                         F.lit(None).cast("double").alias("avg_delay"))
        # A join may skip partitions of the batch in which no weekday falls; their state would not be saved.
        week = batch.unionByName(days).groupBy("day_of_week").agg(F.max("avg_delay").alias("avg_delay")).select(
            "day_of_week", day_name("day_of_week", upper=True).alias("day_name"),
            F.coalesce("avg_delay", F.lit(0.0)).alias("avg_delay"))
        snap.replace(week, batch_id)
        if report is not None:
            current = snap.current(spark_)
            report.refresh(spark_, current.withColumn(
                "avg_delay", F.format_string("%.2f", "avg_delay")), batch_id)

    return run_job(spark, means, "complete", handle, out.checkpoint, trigger, "weekday_arrival_delay")


# --- best legs -------------------------------------------------------------------

def start_best_legs(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                    trigger: dict | None = None) -> StreamingQuery:
    """Running best leg per (flight_date, origin, dest, ampm) from the legs topic.

    The arg-min is a streaming aggregate in update mode; each trigger upserts
    only the keys whose best leg changed.  No watermark: a late message for an
    old date replaces the stored leg when it is better.
    """
    rows = topic_rows(messages, "legs")
    cands = leg_candidates(rows)
    best = cands.groupBy(*BEST_LEG_KEY).agg(F.min(leg_order_key()).alias("_best"))
    result = best.select(*BEST_LEG_KEY, *[F.col(f"_best.{c}").alias(c) for c in
                                          ["arr_delay", "crs_dep_time", "carrier", "flight_num"]]
                         ).select(*BEST_LEG_COLUMNS)
    table = ChangeLogTable(out.table, BEST_LEG_KEY, out.generation(spark))
    report = (SnapshotReport(out.report, BEST_LEG_KEY, "flight", generation=out.generation(spark))
              if out.report else None)
    return run_job(spark, result, "update", _upserting(table, report), out.checkpoint, trigger, "best_legs")


# --- ingest and rejects ------------------------------------------------------------

def start_ingest(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode every distinct message: good rows to the typed table, bad
    messages with their raw line to ``out.extra['quarantine']``.

    Each micro-batch writes its own ``batch_id=N`` folder in both tables, so
    a replayed batch replaces its earlier attempt: no message is written
    twice or lost.
    """
    generation = out.generation(spark)
    good, quarantine = AppendTable(out.table, generation), AppendTable(out.extra["quarantine"], generation)
    m = unique_messages(messages)
    decoded = feed.decode_messages(m, keep=_present(m, "msg_id", "topic", "ts", "line"))
    flight_cols = [n for n, _ in FLIGHT_FIELDS]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            good.append(batch.where(~F.col("bad")).select(
                *_present(batch, "msg_id", "topic", "ts"), *flight_cols), batch_id)
            quarantine.append(batch.where(F.col("bad")).select(
                *_present(batch, "msg_id", "topic", "line", "n_fields")), batch_id)
        finally:
            batch.unpersist()

    return run_job(spark, decoded, "append", handle, out.checkpoint, trigger, "ingest")


def start_line_rejects(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running count per topic of distinct messages and of bad ones."""
    decoded = feed.decode_messages(messages, keep=_present(messages, "msg_id", "topic"))
    decoded = unique_messages(decoded.select(*_present(messages, "msg_id", "topic"), "bad"))
    counts = decoded.groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"),
                                          F.count_if(F.col("bad")).alias("n_bad"))
    table = ChangeLogTable(out.table, ["topic"], out.generation(spark))
    return run_job(spark, counts, "update", _upserting(table), out.checkpoint, trigger, "line_rejects")



# --- best-leg change log -------------------------------------------------------------

CHANGE_SCHEMA = ("msg_id long, ts timestamp, flight_date date, origin string, dest string, "
                 "ampm string, crs_dep_time int, carrier string, flight_num string, "
                 "arr_delay double")


def start_best_leg_changes(spark: SparkSession, messages: DataFrame, out: StreamOutput,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append every legs message that improves its key's best leg to a log.

    The log tells each key's best leg so far: the best row that earlier batches
    logged. A batch's messages are taken in arrival order (ts, msg_id) after it.
    Only the log's rows for the flight dates of the batch are read. Each
    micro-batch's log rows go to ``batch_id=N``, rewritten on replay.
    """
    cands = leg_candidates(topic_rows(messages, "legs"), extra=["msg_id", "ts"])
    log = AppendTable(out.table, out.generation(spark))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            known = log.before(batch.sparkSession, batch_id)
            if known is not None:
                first, last = batch.agg(F.min("flight_date"), F.max("flight_date")).first()
                known = pick_best(known.where(F.col("flight_date").between(F.lit(first), F.lit(last))))
            log.append(best_leg_changes(batch, known), batch_id)
        finally:
            batch.unpersist()

    return run_job(spark, cands, "append", handle, out.checkpoint, trigger, "best_leg_changes")
