"""Keeping stored tables current by merging each day's newly loaded rows.

Rows arrive in day batches: the calendar day (session time zone) of
``ingested_at``.  Each run merges the rows not yet committed, oldest day
first, through ``tarmac.sinks.merge.VersionedMerge``, so a stopped run resumes
after its last committed batch and no row is applied twice.  Both merges
are order-insensitive (a minimum, and sums with counts), so the stored table
equals a single pass over all rows whatever the batch boundaries.

``days_per_commit`` groups consecutive day batches into one commit: a daily
schedule uses 1; a backfill of many pending days groups them to spend one
job per group instead of one per day.  Every day of a group is recorded in
the group's commit marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present, round2
from tarmac.operators.legs import LEG_ORDER, leg_candidates, leg_order_key, pick_best
from tarmac.schema import BEST_LEG_COLUMNS, BEST_LEG_KEY
from tarmac.session import work_dir
from tarmac.sinks.merge import VersionedMerge
from tarmac.sinks.storage import materialize
from tarmac.sources.tables import flight_records

ROUTE_KEYS = ["origin", "dest", "carrier"]
BACKFILL_DAYS_PER_COMMIT = 31


def batch_day() -> F.Column:
    return F.date_format(F.to_date("ingested_at"), "yyyy-MM-dd")


def load_days(flights: DataFrame) -> list[str]:
    """The day batches present, oldest first (one short string per day)."""
    days = flights.select(batch_day().alias("d")).where(F.col("d").isNotNull()).distinct()
    return sorted(r.d for r in days.collect())


def _day_best_legs(rows: DataFrame) -> DataFrame:
    """Per (day batch, leg key): the best leg among that day's rows."""
    cands = leg_candidates(rows, extra=["_day"])
    best = cands.groupBy("_day", *BEST_LEG_KEY).agg(F.min(leg_order_key()).alias("_b"))
    return best.select("_day", *BEST_LEG_KEY, *[F.col(f"_b.{c}").alias(c) for c in LEG_ORDER])


def _merge_best_legs(table: DataFrame | None, partials: DataFrame) -> DataFrame:
    """New content of the months the batch touches: one arg-min over the
    stored legs of those months and the batch's per-day best legs."""
    batch = partials.select(*BEST_LEG_COLUMNS)
    if table is not None:
        touched = batch.select(F.trunc("flight_date", "month").alias("month")).distinct()
        stored = table.join(touched, "month", "left_semi").select(*BEST_LEG_COLUMNS)
        batch = stored.unionByName(batch)
    return pick_best(batch).withColumn("month", F.trunc("flight_date", "month"))


def _day_route_sums(rows: DataFrame) -> DataFrame:
    """Per (day batch, route, carrier): count and sum of the used arrival delays."""
    used = rows.where(all_present(ROUTE_KEYS + ["arr_delay"]))
    return used.groupBy("_day", *ROUTE_KEYS).agg(F.count(F.lit(1)).alias("n_flights"),
                                                 F.sum("arr_delay").alias("sum_delay"))


def _merge_route_sums(table: DataFrame | None, partials: DataFrame) -> DataFrame:
    parts = partials.select(*ROUTE_KEYS, "n_flights", "sum_delay")
    if table is not None:
        parts = table.select(*ROUTE_KEYS, "n_flights", "sum_delay").unionByName(parts)
    return parts.groupBy(*ROUTE_KEYS).agg(F.sum("n_flights").alias("n_flights"),
                                          F.sum("sum_delay").alias("sum_delay"))


class DailyMerge:
    """Merge the day batches of a flight table into a stored table.

    A run first reduces every pending day batch in one pass over the flight
    table: ``per_day`` aggregates the rows by (day, key), and the result is
    written, range-partitioned and sorted by day, to the shared checkpoint
    folder.  Each commit then reads only the slice of its days (file and
    row-group statistics on the day column skip the rest), so the raw table
    is scanned once per run however many commits follow.

    Each commit records the latest ``ingested_at`` that it read of every day.
    Rows loaded into a day after that are merged by the next run, so a day may
    be merged while it is still loading.  This takes rows with the same
    ``ingested_at`` to appear in the flight table together.
    """

    def __init__(self, root: str, per_day, merge, partition_by: str | None = None):
        self.store = VersionedMerge(root, partition_by)
        self.per_day = per_day
        self.merge = merge

    def pending_rows(self, spark: SparkSession, flights: DataFrame) -> DataFrame:
        """The rows not merged yet, with their day batch and load time in microseconds."""
        loads = flights.withColumns({"_day": batch_day(), "_loaded": F.unix_micros("ingested_at")})
        loads = loads.where(F.col("_day").isNotNull())
        done = self.store.committed_batches(spark)
        if not done:
            return loads
        # One short row per day merged so far.
        read = spark.createDataFrame(sorted(done.items()), "_day string, _read long")
        return loads.join(read, "_day", "left").where("_read is null or _loaded > _read").drop("_read")

    def pending_days(self, spark: SparkSession, flights: DataFrame) -> list[str]:
        return load_days(self.pending_rows(spark, flights))

    def run(self, spark: SparkSession, flights: DataFrame, days_per_commit: int = 1,
            until: str | None = None) -> int:
        """Merge pending day batches; returns the number of commits made."""
        loads = self.pending_rows(spark, flights)
        if until:
            loads = loads.where(F.col("ingested_at") < F.to_timestamp(F.lit(until)))
        # Every day with rows is a batch, even when none of its rows is usable;
        # listing them reads only the ingested_at column.
        read = {r._day: r.upto for r in loads.groupBy("_day").agg(F.max("_loaded").alias("upto")).collect()}
        pending = sorted(read)
        if not pending:
            return 0
        # The full rows are read only inside the pending days' time range: a
        # plain range on ingested_at reaches the Parquet reader, so row groups
        # loaded before or after it are skipped; the day test keeps it exact.
        first = F.to_timestamp(F.lit(pending[0]))
        after = F.to_timestamp(F.date_add(F.to_date(F.lit(pending[-1])), 1))
        rows = loads.where((F.col("ingested_at") >= first) & (F.col("ingested_at") < after))
        reduced = self.per_day(rows).repartitionByRange("_day").sortWithinPartitions("_day")
        partials = materialize(spark, reduced, "day-partials")
        commits = 0
        for i in range(0, len(pending), days_per_commit):
            group = pending[i:i + days_per_commit]
            slice_ = partials.where(F.col("_day").between(group[0], group[-1]))
            self.store.commit(spark, {day: read[day] for day in group}, slice_, self.merge)
            commits += 1
        return commits

    def table(self, spark: SparkSession) -> DataFrame | None:
        return self.store.table(spark)


def best_leg_merge(root: str) -> DailyMerge:
    """The best-leg table, partitioned by flight month so a batch rewrites
    only the months it touches (late rows touch old months)."""
    return DailyMerge(root, _day_best_legs, _merge_best_legs, "month")


def route_mean_merge(root: str) -> DailyMerge:
    """Sums and counts per (origin, dest, carrier); the table is bounded by
    the number of route-carrier pairs and is replaced whole per commit."""
    return DailyMerge(root, _day_route_sums, _merge_route_sums)


def best_legs_view(table: DataFrame) -> DataFrame:
    return table.select(*BEST_LEG_COLUMNS)


def route_means_view(table: DataFrame) -> DataFrame:
    return table.select(*ROUTE_KEYS, "n_flights", "sum_delay",
                        round2(F.col("sum_delay") / F.col("n_flights")).alias("avg_delay"))


def best_legs_incremental_merge(spark: SparkSession, data_dir: str,
                                days_per_commit: int = BACKFILL_DAYS_PER_COMMIT) -> DataFrame:
    """Backfill the best-leg table from every day batch and return it."""
    merge = best_leg_merge(work_dir(spark, "best-legs-merge"))
    merge.run(spark, flight_records(spark, data_dir), days_per_commit)
    table = merge.table(spark)
    if table is None:
        return spark.createDataFrame([], "flight_date date, origin string, dest string, ampm string, "
                                         "crs_dep_time int, carrier string, flight_num string, "
                                         "arr_delay double")
    return best_legs_view(table)


def route_means_incremental_merge(spark: SparkSession, data_dir: str,
                                  days_per_commit: int = BACKFILL_DAYS_PER_COMMIT) -> DataFrame:
    """Backfill the route-carrier sums from every day batch and return the means."""
    merge = route_mean_merge(work_dir(spark, "route-means-merge"))
    merge.run(spark, flight_records(spark, data_dir), days_per_commit)
    table = merge.table(spark)
    if table is None:
        return spark.createDataFrame([], "origin string, dest string, carrier string, "
                                         "n_flights long, sum_delay double, avg_delay double")
    return route_means_view(table)


ROUTE_MEANS_INCREMENTAL_MERGE_SQL = """
SELECT origin, dest, carrier, count(*) AS n_flights, sum(arr_delay) AS sum_delay,
       floor(sum(arr_delay) / count(*) * 100 + 0.5) / 100 AS avg_delay
FROM flight_records
WHERE origin IS NOT NULL AND origin <> '' AND dest IS NOT NULL AND dest <> ''
  AND carrier IS NOT NULL AND carrier <> '' AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
GROUP BY origin, dest, carrier
"""
