"""Rebuild the five stored lookup tables and their reports from one read.

The five tables: mean departure delay per (origin, carrier) and per route,
mean arrival delay per route and per (route, carrier), and the best leg per
(flight_date, origin, dest, ampm).

One scan of the flight table feeds one aggregation keyed by (flight_date,
origin, dest, ampm, carrier) that keeps, per group, the sum and count of the
present departure and arrival delays and the best leg candidate.  That
intermediate is written once to the shared checkpoint folder; the five
tables are roll-ups of it (a mean over a coarser key is the ratio of summed
sums and counts).  Every table and report goes into a new version folder,
and a single commit marker written last makes the whole set current at
once; readers resolve the newest committed version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present, code_present, half_day, number_present, round2
from tarmac.operators.legs import LEG_ORDER
from tarmac.schema import BEST_LEG_COLUMNS, BEST_LEG_KEY, LEG_FIELDS
from tarmac.session import deal_out, work_dir
from tarmac.sinks.storage import materialize
from tarmac.sinks.tables import commit_version, current_version, new_version
from tarmac.sources.tables import flight_records

MEAN_TABLES = {
    "airport_airline_departure_delay": (["origin", "carrier"], "dep"),
    "airport_airport_departure_delay": (["origin", "dest"], "dep"),
    "airport_airport_arrival_delay": (["origin", "dest"], "arr"),
    "airport_airport_airline_arrival_delay": (["origin", "dest", "carrier"], "arr"),
}
BEST_LEG_TABLE = "best_legs"
GROUP = ["flight_date", "origin", "dest", "ampm", "carrier"]


def delay_partials(flights: DataFrame) -> DataFrame:
    """Per (flight_date, origin, dest, ampm, carrier): delay sums and counts and
    the best leg candidate, from a single scan.

    Groups are small and best legs are found by sorting, so rows are dealt out by
    key first: a task that reads many small files needn't sort all their rows.
    """
    dep_ok = number_present("dep_delay")
    arr_ok = number_present("arr_delay")
    leg_ok = all_present(LEG_FIELDS)
    leg = F.when(leg_ok, F.struct(*[F.col(c) for c in LEG_ORDER]))
    rows = flights.select(*GROUP[:3], half_day("crs_dep_time").alias("ampm"), "carrier",
                          "crs_dep_time", "flight_num", "dep_delay", "arr_delay",
                          dep_ok.alias("_dep_ok"), arr_ok.alias("_arr_ok"), leg.alias("_leg"))
    return deal_out(rows, *BEST_LEG_KEY).groupBy(*GROUP).agg(
        F.sum(F.when(F.col("_dep_ok"), F.col("dep_delay"))).alias("dep_sum"),
        F.count_if(F.col("_dep_ok")).alias("dep_n"),
        F.sum(F.when(F.col("_arr_ok"), F.col("arr_delay"))).alias("arr_sum"),
        F.count_if(F.col("_arr_ok")).alias("arr_n"),
        F.min("_leg").alias("leg"))


def mean_from_partials(partials: DataFrame, keys: list[str], measure: str) -> DataFrame:
    used = partials.where(F.col(f"{measure}_n") > 0)
    for k in keys:
        used = used.where(code_present(k))
    agg = used.groupBy(*keys).agg(F.sum(f"{measure}_sum").alias("_s"),
                                  F.sum(f"{measure}_n").alias("_n"))
    return agg.select(*keys, round2(F.col("_s") / F.col("_n")).alias("avg_delay"))


def best_legs_from_partials(partials: DataFrame) -> DataFrame:
    legs = deal_out(partials.where(F.col("leg").isNotNull()).select(*BEST_LEG_KEY, "leg"), *BEST_LEG_KEY)
    best = legs.groupBy(*BEST_LEG_KEY).agg(F.min("leg").alias("_b"))
    return best.select(*BEST_LEG_KEY, *[F.col(f"_b.{c}").alias(c) for c in LEG_ORDER]) \
        .select(*BEST_LEG_COLUMNS)


def _store(spark: SparkSession, table: DataFrame, path: str, report_path: str,
           keys: list[str], value_text) -> None:
    """Write a keyed table and its ordered report from one global sort.

    ``orderBy`` range-partitions and sorts the rows once; the table files and
    the report files are written from that same sorted, persisted result, so
    both come out in key order (part files follow the ranges).
    """
    ordered = table.orderBy(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered.write.mode("overwrite").parquet(path)
        key_text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        (ordered.select(F.concat(key_text, F.lit("\t"), value_text).alias("line"))
         .write.mode("overwrite").text(report_path))
    finally:
        ordered.unpersist()


def refresh_delay_tables(spark: SparkSession, flights: DataFrame, out_root: str) -> DataFrame:
    """Write a new version of the five tables and reports, then publish it.

    Returns (table, version, path, n_rows) for the published version.
    """
    version = new_version()
    base = f"{out_root.rstrip('/')}/{version}"
    partials = materialize(spark, delay_partials(flights), "delay-partials")
    written = []
    for name, (keys, measure) in MEAN_TABLES.items():
        _store(spark, mean_from_partials(partials, keys, measure), f"{base}/{name}",
               f"{base}/reports/{name}", keys, F.col("avg_delay").cast("string"))
        written.append(name)
    leg_text = F.concat_ws(",", F.format_string("%04d", "crs_dep_time"), "carrier", "flight_num",
                           F.col("arr_delay").cast("string"))
    _store(spark, best_legs_from_partials(partials), f"{base}/{BEST_LEG_TABLE}",
           f"{base}/reports/{BEST_LEG_TABLE}", BEST_LEG_KEY, leg_text)
    written.append(BEST_LEG_TABLE)
    commit_version(spark, out_root, version, ",".join(written))
    return published_tables(spark, out_root)


def published_tables(spark: SparkSession, out_root: str) -> DataFrame:
    """(table, version, path, n_rows) of the current version."""
    version = current_version(spark, out_root)
    parts = []
    for name in list(MEAN_TABLES) + [BEST_LEG_TABLE]:
        path = f"{out_root.rstrip('/')}/{version}/{name}"
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(version).alias("version"), F.lit(path).alias("path"),
            "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_published(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One table of the current version."""
    version = current_version(spark, out_root)
    return spark.read.parquet(f"{out_root.rstrip('/')}/{version}/{name}")


def delay_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five lookup tables and reports into a fresh folder."""
    return refresh_delay_tables(spark, flight_records(spark, data_dir),
                                work_dir(spark, "delay-tables"))
