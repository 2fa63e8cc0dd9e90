"""Jobs over the monthly zipped CSV archives.

The query functions read the archives from a table of files (path, modified,
length, content) in the data folder; the ``run_*`` jobs take any archive
source (such a table or a folder tree on storage) and write their outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import round2
from tarmac.functions.parsing import empty_to_null, parse_date, parse_int, parse_number
from tarmac.operators import itineraries as itin
from tarmac.operators import legs as leg_ops
from tarmac.operators import timetable
from tarmac.operators.quality import unknown_codes
from tarmac.schema import LEG_HEADERS
from tarmac.sinks.storage import materialize
from tarmac.sinks.text import csv_line
from tarmac.sources import archives, feed
from tarmac.sources.tables import archive_files, feed_lines, flight_records, trip_requests

LEG_YEAR = 2008


def load_archive_files(spark: SparkSession, source: str, years: list[int] | None = None) -> DataFrame:
    """Archive files from a Parquet table of files or from a folder tree of zips."""
    if source.endswith(".parquet"):
        return _spread(archives.in_years(spark.read.parquet(source), years))
    return archives.list_archive_files(spark, source, years)


def _files(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    return _spread(archives.in_years(archive_files(spark, data_dir), years))


def _spread(files: DataFrame) -> DataFrame:
    return archives.spread_files(files, files.sparkSession.sparkContext.defaultParallelism)


def archive_table(spark: SparkSession, data_dir: str, headers: list[str]) -> DataFrame:
    """The named fields of every archive flight as text, unzipped once and stored for the job."""
    return materialize(spark, archives.archive_rows(_files(spark, data_dir), headers), "archive-text")


def ingest(files: DataFrame) -> DataFrame:
    """One typed flight row per archive data row, with its year and source."""
    return archives.typed_flights(archives.archive_rows(files))


def archive_ingest(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Every archive data row as a typed flight row, with year and source."""
    return ingest(_files(spark, data_dir, years))


def routes(files: DataFrame) -> DataFrame:
    raw = archives.archive_rows(files, ["Origin", "Dest"])
    return raw.select(F.when(F.col("Origin") != "", F.col("Origin")).alias("origin"),
                      F.when(F.col("Dest") != "", F.col("Dest")).alias("dest"))


def routes_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination of every archive flight, all years."""
    return routes(_files(spark, data_dir))


def legs_extract(spark: SparkSession, data_dir: str, year: int = LEG_YEAR) -> DataFrame:
    """The seven leg fields of every flight in one year's archives."""
    return archives.typed_legs(archives.archive_rows(_files(spark, data_dir, [year]), LEG_HEADERS))


def leg_messages(files: DataFrame) -> DataFrame:
    """Legs-layout message text: the seven raw fields joined by commas."""
    raw = archives.archive_rows(files, LEG_HEADERS)
    return raw.select(csv_line([F.col(h) for h in LEG_HEADERS]).alias("value"))


def legs_publish(spark: SparkSession, data_dir: str, year: int = LEG_YEAR) -> DataFrame:
    """The legs-layout messages one year's archives publish, one per flight."""
    return leg_messages(_files(spark, data_dir, [year]))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored file: readability, entries, data rows and missing headers."""
    return archives.archive_inventory(_files(spark, data_dir))


def airport_traffic_by_year(spark: SparkSession, data_dir: str,
                            years: list[int] | None = None) -> DataFrame:
    """Departures plus arrivals per airport for each year folder."""
    raw = archives.archive_rows(_files(spark, data_dir, years), ["Origin", "Dest"])
    raw = raw.select(archives.archive_year("path").alias("year"), "Origin", "Dest")
    ends = raw.select("year", F.explode(F.array("Origin", "Dest")).alias("airport"))
    ends = ends.where(F.col("airport").isNotNull() & (F.col("airport") != ""))
    return ends.groupBy("year", "airport").agg(F.count(F.lit(1)).alias("n_flights"))


ARCHIVE_ITINERARY_COLUMNS = [
    "request_id", "found", "total_delay", "leg1_dep_time", "leg1_carrier", "leg1_flight_num",
    "leg1_arr_delay", "leg2_date", "leg2_dep_time", "leg2_carrier", "leg2_flight_num",
    "leg2_arr_delay",
]


def archive_best_legs(files: DataFrame) -> DataFrame:
    return leg_ops.best_legs(archives.typed_legs(archives.archive_rows(files, LEG_HEADERS)))


def archive_to_itineraries(spark: SparkSession, data_dir: str, year: int = LEG_YEAR) -> DataFrame:
    """Best legs from one year's archives, then every trip request answered."""
    best = materialize(spark, archive_best_legs(_files(spark, data_dir, [year])), "archive-legs")
    answers = itin.find_itineraries(best, trip_requests(spark, data_dir))
    return answers.select(*ARCHIVE_ITINERARY_COLUMNS)


def cancellations(files: DataFrame) -> DataFrame:
    """Per carrier and month: scheduled, cancelled and diverted flights, and other missing delays."""
    raw = archives.archive_rows(files, ["FlightDate", "UniqueCarrier", "Cancelled", "Diverted", "ArrDelay"])

    def flag(name):
        return F.coalesce(parse_number(name) == 1, F.lit(False))

    rows = raw.select(
        F.col("UniqueCarrier").alias("carrier"), F.trunc(parse_date("FlightDate"), "month").alias("month"),
        flag("Cancelled").alias("cancelled"), flag("Diverted").alias("diverted"),
        parse_number("ArrDelay").isNull().alias("missing")).where("carrier <> '' and month is not null")
    return rows.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("n_scheduled"), F.count_if("cancelled").alias("n_cancelled"),
        F.count_if("diverted").alias("n_diverted"),
        F.count_if(F.col("missing") & ~F.col("cancelled") & ~F.col("diverted")).alias("n_missing_delay"),
        (F.count_if("cancelled") / F.count(F.lit(1))).alias("cancelled_share"))


def carrier_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and diverted flights per carrier and month, apart from missing delays."""
    return cancellations(_files(spark, data_dir))


def knock_on(files: DataFrame) -> DataFrame:
    """Per airport: departure delays of aircraft that had arrived late, and of the others.

    An aircraft's flights of a day are numbered by scheduled time; a turnaround
    joins a flight to one with the next number from the airport it went to.
    Flights with the same number are summed up first, so repeats never pair up.
    """
    raw = archives.archive_rows(
        files, ["FlightDate", "TailNum", "CRSDepTime", "Origin", "Dest", "DepDelay", "ArrDelay"])
    flights = raw.select(
        parse_date("FlightDate").alias("day"), empty_to_null("TailNum").alias("tail"),
        parse_int("CRSDepTime").alias("time"), empty_to_null("Origin").alias("origin"),
        empty_to_null("Dest").alias("dest"), parse_number("DepDelay").alias("dep_delay"),
        parse_number("ArrDelay").alias("arr_delay")).dropna().distinct()
    number = F.dense_rank().over(Window.partitionBy("tail", "day").orderBy("time"))
    flights = materialize(files.sparkSession, flights.withColumn("number", number), "aircraft-days")
    arrived = flights.groupBy("tail", "day", F.col("number") + 1, F.col("dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("n_in"), F.count_if(F.col("arr_delay") > 0).alias("n_late"))
    arrived = arrived.toDF("tail", "day", "number", "airport", "n_in", "n_late")
    left = flights.groupBy("tail", "day", "number", F.col("origin").alias("airport")).agg(
        F.count(F.lit(1)).alias("n_out"), F.sum("dep_delay").alias("delay"))
    late, on_time = F.col("n_late"), F.col("n_in") - F.col("n_late")

    def mean_after(n):
        pairs = F.sum(n * F.col("n_out"))
        return round2(F.when(pairs > 0, F.sum(n * F.col("delay")) / F.greatest(pairs, F.lit(1))))

    return arrived.join(left, ["tail", "day", "number", "airport"]).groupBy("airport").agg(
        F.sum(F.col("n_in") * F.col("n_out")).alias("n_turnarounds"),
        F.sum(late * F.col("n_out")).alias("n_late_in"),
        mean_after(late).alias("avg_after_late"), mean_after(on_time).alias("avg_after_on_time"))


def late_aircraft_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late aircraft leave each airport again after late and after punctual arrivals."""
    return knock_on(_files(spark, data_dir))


def aircraft_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights of every aircraft on each day, idle days included, and the time between first and last."""
    return timetable.aircraft_days(archives.archive_rows(_files(spark, data_dir), timetable.AIRCRAFT_HEADERS))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes in flights, messages and requests that no archive has, with the one probably meant."""
    def codes(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.explode(F.array(*columns)).alias("code"))

    known = codes(archives.archive_rows(_files(spark, data_dir), ["Origin", "Dest"]), "Origin", "Dest")
    known = materialize(spark, known.where("code <> ''").distinct(), "airport-codes")
    tables = {
        "flight_records": codes(flight_records(spark, data_dir), "origin", "dest"),
        "feed_lines": codes(feed.decode_flight_lines(feed_lines(spark, data_dir)), "origin", "dest"),
        "trip_requests": codes(trip_requests(spark, data_dir), "origin", "stopover", "dest"),
    }
    used = [table.select(F.lit(name).alias("table_name"), "code") for name, table in tables.items()]
    return unknown_codes(reduce(DataFrame.unionByName, used), known)
