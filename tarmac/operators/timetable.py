"""Questions about scheduled times: connections, delays known in advance and journeys.

Times are minutes since 1970 in local time.  A flight that is due before it leaves
arrives on the next day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import minute_of
from tarmac.functions.parsing import empty_to_null, parse_clock, parse_date, parse_number
from tarmac.operators.running import best_before
from tarmac.sinks.storage import materialize

HEADERS = ["FlightDate", "CRSDepTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "Origin", "Dest",
           "DepDelay", "ArrDelay"]
AIRCRAFT_HEADERS = ["TailNum", "FlightDate", "CRSDepTime", "DepDelay", "FlightNum", "Origin", "Dest", "Cancelled"]
DAY = 1440
MIN_TRANSFER, MAX_TRANSFER = 45, 180


def timetable(raw: DataFrame) -> DataFrame:
    """Typed flights with ``departs`` and ``arrives``, from archive text with ``HEADERS``.

    Fields that are missing or don't parse are null, and so are times that need them.
    """
    typed = raw.select(
        parse_date("FlightDate").alias("flight_date"), parse_clock("CRSDepTime").alias("crs_dep_time"),
        parse_clock("CRSArrTime").alias("crs_arr_time"), empty_to_null("UniqueCarrier").alias("carrier"),
        empty_to_null("FlightNum").alias("flight_num"), empty_to_null("Origin").alias("origin"),
        empty_to_null("Dest").alias("dest"), parse_number("DepDelay").alias("dep_delay"),
        parse_number("ArrDelay").alias("arr_delay"))
    next_day = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), DAY).when(
        F.col("crs_arr_time") >= F.col("crs_dep_time"), 0)
    return typed.select("*", minute_of("flight_date", "crs_dep_time").alias("departs"),
                        (minute_of("flight_date", "crs_arr_time") + next_day).alias("arrives"))


def short_connections(flights: DataFrame, shortest: int = MIN_TRANSFER, longest: int = MAX_TRANSFER) -> DataFrame:
    """Per ``origin, stopover, dest``: connections of ``shortest`` to ``longest`` minutes, and how many were missed.

    Departures are kept in buckets of the longest transfer, so an arrival meets those
    of two buckets at its airport, and never all.  Equal flights are counted first
    and joined once.  ``n_flown`` counts the connections with both delays known.
    """
    used = flights.where("departs is not null and arrives is not null and origin is not null and dest is not null")
    arrivals = used.groupBy("origin", F.col("dest").alias("stopover"), "arrives",
                            (F.col("arrives") + F.col("arr_delay")).alias("arrived")).agg(F.count("*").alias("n_in"))
    departures = used.groupBy(F.col("origin").alias("stopover"), "dest", "departs",
                              (F.col("departs") + F.col("dep_delay")).alias("departed")).agg(F.count("*").alias("n_out"))

    def bucket(minute: Column) -> Column:
        return F.floor(minute / longest)

    arrivals = arrivals.withColumn("bucket", F.explode(F.sequence(
        bucket(F.col("arrives") + shortest), bucket(F.col("arrives") + longest))))
    pairs = arrivals.join(departures.withColumn("bucket", bucket(F.col("departs"))), ["stopover", "bucket"]).where(
        (F.col("departs") - F.col("arrives")).between(shortest, longest))
    times = F.col("n_in") * F.col("n_out")
    flown = F.col("arrived").isNotNull() & F.col("departed").isNotNull()

    def counted(which: Column) -> Column:
        return F.sum(F.when(which, times).otherwise(0))

    return pairs.groupBy("origin", "stopover", "dest").agg(
        F.sum(times).alias("n_connections"), counted(flown).alias("n_flown"),
        counted(flown & (F.col("arrived") > F.col("departed"))).alias("n_missed")).withColumn(
        "missed_share", F.when(F.col("n_flown") > 0, F.col("n_missed") / F.greatest("n_flown", F.lit(1))))


def last_known_delay(flights: DataFrame) -> DataFrame:
    """Flights with ``last_arr_delay`` and ``minutes_since``: the latest arrival at their origin before they were due.

    Flights without a scheduled departure or origin are left out; they still count as
    arrivals if their own are known.  Of arrivals at one moment the most delayed counts.
    """
    arrived = F.col("arrives") + F.col("arr_delay")
    arrivals = flights.select(F.col("dest").alias("origin"), arrived.alias("at"),
                              F.struct(arrived.alias("at"), "arr_delay").alias("value"))
    due = flights.where("departs is not null and origin is not null").select(
        "flight_date", "crs_dep_time", "carrier", "flight_num", "origin", "dest", "dep_delay",
        F.col("departs").cast("double").alias("at"))
    found = best_before(due, arrivals, ["origin"], DAY)
    return found.select(*[c for c in due.columns if c != "at"], F.col("found.arr_delay").alias("last_arr_delay"),
                        (F.col("at") - F.col("found.at")).alias("minutes_since"))


def earliest_journeys(spark: SparkSession, flights: DataFrame, requests: DataFrame, max_flights: int = 3,
                      transfer: int = MIN_TRANSFER) -> DataFrame:
    """The journey of up to ``max_flights`` flights that reaches each request's ``dest`` first.

    ``requests`` has ``request_id, origin, dest, flight_date``.  The search runs once
    for each origin and day that is asked for.  With every further flight it keeps,
    for each airport, only the journey that gets there first, and only if no journey
    with fewer flights is as early: waiting is allowed, so no other can do better
    later on.  The last flight is looked up for the wanted destinations alone.
    """
    label = F.concat_ws(" ", F.col("flight_date").cast("string"), F.format_string("%04d", "crs_dep_time"),
                        F.coalesce("carrier", F.lit("")), F.coalesce("flight_num", F.lit("")), "origin", "dest")
    # The next departure is the last one when time runs backwards.
    legs = materialize(spark, flights.where(
        "departs is not null and arrives is not null and origin is not null and dest is not null").groupBy(
        "origin", "dest", (-F.col("departs")).alias("at")).agg(
        F.min(F.struct("arrives", label.alias("flight"))).alias("value")), "timetable")
    routes = materialize(spark, legs.select("origin", "dest").distinct(), "flown-routes")
    asked = requests.where("origin is not null and dest is not null and flight_date is not null")
    wanted = materialize(spark, asked.select(
        F.col("origin").alias("start"), F.col("flight_date").alias("day"), "dest").distinct(), "wanted")

    reached = wanted.select("start", "day", F.col("start").alias("origin"), minute_of("day", F.lit(0)).alias("ready"),
                            F.array().cast("array<string>").alias("flights")).distinct()
    best = None
    for n in range(1, max_flights + 1):
        lookups = reached.join(routes, "origin")
        if n == max_flights:
            lookups = lookups.join(wanted, ["start", "day", "dest"], "left_semi")
        found = best_before(lookups.withColumn("at", -F.col("ready")), legs, ["origin", "dest"], 30 * DAY,
                            best=F.min, inclusive=True).where("found is not null")
        arrived = found.groupBy("start", "day", "dest").agg(F.min(F.struct(
            F.col("found.arrives").alias("arrives"), F.lit(n).alias("n_flights"),
            F.concat("flights", F.array("found.flight")).alias("flights"))).alias("journey"))
        if best is not None:
            before = best.select("start", "day", "dest", F.col("journey.arrives").alias("before"))
            arrived = arrived.join(before, ["start", "day", "dest"], "left").where(
                "before is null or journey.arrives < before").drop("before")
        arrived = materialize(spark, arrived, "journeys")
        best = arrived if best is None else best.unionByName(arrived).groupBy("start", "day", "dest").agg(
            F.min("journey").alias("journey"))
        reached = arrived.select("start", "day", F.col("dest").alias("origin"),
                                 (F.col("journey.arrives") + transfer).alias("ready"), "journey.flights")

    answers = best.join(wanted, ["start", "day", "dest"], "left_semi").select(
        F.col("start").alias("origin"), F.col("day").alias("flight_date"), "dest", "journey")
    arrives = F.col("journey.arrives")
    minute = F.pmod(arrives, F.lit(DAY))
    return requests.join(answers, ["origin", "flight_date", "dest"], "left").select(
        "request_id", F.col("journey").isNotNull().alias("found"),
        F.date_from_unix_date(F.floor(arrives / DAY).cast("int")).alias("arr_date"),
        (F.floor(minute / 60) * 100 + minute % 60).cast("int").alias("arr_time"),
        F.col("journey.n_flights").alias("n_flights"), F.col("journey.flights").alias("flights"))


def aircraft_days(raw: DataFrame) -> DataFrame:
    """Per aircraft and day: flights, and minutes between its first and last actual departure.

    ``raw`` is archive text with ``AIRCRAFT_HEADERS``.  Every day from an aircraft's
    first to its last flight has a row; on idle days ``n_flights`` is 0 and
    ``minutes_between`` null.  Flights that were cancelled, or lack the aircraft or a
    usable date, time or delay, are left out, and repeated rows count once.
    """
    cancelled = F.coalesce(parse_number("Cancelled") == 1, F.lit(False))
    flown = raw.where(~cancelled).select(
        empty_to_null("TailNum").alias("tail_num"), parse_date("FlightDate").alias("flight_date"),
        parse_clock("CRSDepTime").alias("time"), parse_number("DepDelay").alias("delay"), "FlightNum", "Origin", "Dest")
    flown = flown.dropna(subset=["tail_num", "flight_date", "time", "delay"]).distinct()
    left = F.floor(F.col("time") / 100) * 60 + F.col("time") % 100 + F.col("delay")
    days = flown.groupBy("tail_num", "flight_date").agg(
        F.count(F.lit(1)).alias("n_flights"), (F.max(left) - F.min(left)).alias("minutes_between"))
    # Each day also stands for the idle ones up to the next.
    following = F.lead("flight_date").over(Window.partitionBy("tail_num").orderBy("flight_date"))
    spans = days.withColumn("until", F.coalesce(F.date_sub(following, 1), "flight_date")).withColumn(
        "day", F.explode(F.sequence("flight_date", "until")))
    active = F.col("day") == F.col("flight_date")
    return spans.select("tail_num", F.col("day").alias("flight_date"),
                        F.when(active, F.col("n_flights")).otherwise(0).alias("n_flights"),
                        F.when(active, F.col("minutes_between")).alias("minutes_between"))
