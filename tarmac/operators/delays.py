"""Mean-delay analyses.

Every mean here is ``round2(avg(measure))`` over the rows where the grouping
keys and the measure are present.  Spark plans each one as a partial
aggregate before the shuffle and a final aggregate after it, so a hot key
(one hub airport holding a third of all rows) is reduced to one row per
input partition before it moves.  All functions accept streaming DataFrames
as well, except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present, code_present, day_name, half_day, number_present, round2
from tarmac.operators.quality import require_fields


def mean_delay(flights: DataFrame, keys: list[str], measure: str,
               with_count: bool = False) -> DataFrame:
    """Rounded mean of ``measure`` per ``keys`` over rows with all of them present."""
    used = require_fields(flights.select(*keys, measure), keys + [measure])
    aggs = [F.avg(measure).alias("_mean")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_flights"))
    out = used.groupBy(*keys).agg(*aggs)
    cols = list(keys) + (["n_flights"] if with_count else []) + [round2("_mean").alias("avg_delay")]
    return out.select(*cols)


def carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier."""
    return mean_delay(flights, ["carrier"], "arr_delay")


def weekday_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per reported weekday (1-7), labelled Monday..Sunday.

    Weekdays outside 1-7 are rejected; unseen weekdays are absent.
    """
    means = mean_delay(flights, ["day_of_week"], "arr_delay")
    return means.select("day_of_week", day_name("day_of_week").alias("day_name"), "avg_delay")


def origin_carrier_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per origin airport and carrier."""
    return mean_delay(flights, ["origin", "carrier"], "dep_delay")


def route_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per directed route."""
    return mean_delay(flights, ["origin", "dest"], "dep_delay")


def route_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route."""
    return mean_delay(flights, ["origin", "dest"], "arr_delay")


def route_carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route and carrier."""
    return mean_delay(flights, ["origin", "dest", "carrier"], "arr_delay")


def carrier_summary(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, delay counts and both rounded mean delays.

    Each mean is taken over the rows where that delay is present and is null
    when there are none.
    """
    f = flights.where(code_present("carrier"))
    dep_ok = number_present("dep_delay")
    arr_ok = number_present("arr_delay")
    agg = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(dep_ok).alias("n_dep_delay"),
        F.count_if(arr_ok).alias("n_arr_delay"),
        F.avg(F.when(dep_ok, F.col("dep_delay"))).alias("_dep"),
        F.avg(F.when(arr_ok, F.col("arr_delay"))).alias("_arr"),
    )
    return agg.select("carrier", "n_flights", "n_dep_delay", "n_arr_delay",
                      round2("_dep").alias("avg_dep_delay"),
                      round2("_arr").alias("avg_arr_delay"))


def airport_delay_profile(flights: DataFrame) -> DataFrame:
    """Per airport: departures, arrivals, mean departure delay as origin and
    mean arrival delay as destination.

    Each flight row becomes two endpoint rows (origin with its departure
    delay, destination with its arrival delay) inside the scan stage, so one
    shuffle of pre-aggregated rows answers all four measures.
    """
    ends = flights.select(F.inline(F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(True).alias("is_dep"),
                 F.when(number_present("dep_delay"), F.col("dep_delay")).alias("delay")),
        F.struct(F.col("dest").alias("airport"), F.lit(False).alias("is_dep"),
                 F.when(number_present("arr_delay"), F.col("arr_delay")).alias("delay")),
    ))).where(code_present("airport"))
    agg = ends.groupBy("airport").agg(
        F.count_if(F.col("is_dep")).alias("n_departures"),
        F.count_if(~F.col("is_dep")).alias("n_arrivals"),
        F.avg(F.when(F.col("is_dep"), F.col("delay"))).alias("_dep"),
        F.avg(F.when(~F.col("is_dep"), F.col("delay"))).alias("_arr"),
    )
    return agg.select("airport", "n_departures", "n_arrivals",
                      round2("_dep").alias("avg_dep_delay"),
                      round2("_arr").alias("avg_arr_delay"))


def half_day_route_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route for morning (B) and afternoon (A)
    departures, with the number of flights behind each mean."""
    used = flights.where(all_present(["origin", "dest", "crs_dep_time", "arr_delay"]))
    used = used.select("origin", "dest", half_day("crs_dep_time").alias("ampm"), "arr_delay")
    return mean_delay(used, ["origin", "dest", "ampm"], "arr_delay", with_count=True)


def weekday_route_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per directed route and reported weekday (1-7)."""
    return mean_delay(flights, ["origin", "dest", "day_of_week"], "dep_delay", with_count=True)


def route_delay_by_month(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route and calendar month of the flight.

    ``month`` is the first day of the month.
    """
    used = flights.where(F.col("flight_date").isNotNull())
    used = used.select("origin", "dest", F.trunc("flight_date", "month").alias("month"), "arr_delay")
    return mean_delay(used, ["origin", "dest", "month"], "arr_delay", with_count=True)


ON_TIME_MINUTES = 15.0


def route_on_time_share(flights: DataFrame, threshold: float = ON_TIME_MINUTES) -> DataFrame:
    """Per (origin, dest, carrier): flights with an arrival delay, how many
    arrived no more than ``threshold`` minutes late, and that share."""
    used = require_fields(flights.select("origin", "dest", "carrier", "arr_delay"),
                          ["origin", "dest", "carrier", "arr_delay"])
    agg = used.groupBy("origin", "dest", "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("arr_delay") <= threshold).alias("n_on_time"))
    return agg.withColumn("share", F.col("n_on_time") / F.col("n_flights"))


def carrier_delay_by_month(flights: DataFrame) -> DataFrame:
    """Per carrier and calendar month (its first day): flights and both
    rounded mean delays, each over the rows where that delay is present."""
    f = flights.where(code_present("carrier") & F.col("flight_date").isNotNull())
    dep_ok = number_present("dep_delay")
    arr_ok = number_present("arr_delay")
    agg = f.groupBy("carrier", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(F.when(dep_ok, F.col("dep_delay"))).alias("_dep"),
        F.avg(F.when(arr_ok, F.col("arr_delay"))).alias("_arr"))
    return agg.select("carrier", "month", "n_flights", round2("_dep").alias("avg_dep_delay"),
                      round2("_arr").alias("avg_arr_delay"))


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Per directed route and month: the month's rounded mean arrival delay,
    the previous flown month of the route and its mean, and the change.

    The comparison is a window over the monthly means of one route, so each
    window partition holds one route's months, never flight rows.
    """
    monthly = route_delay_by_month(flights)
    w = Window.partitionBy("origin", "dest").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_delay = F.lag("avg_delay").over(w)
    return monthly.select(
        "origin", "dest", "month", "n_flights", "avg_delay",
        prev_month.alias("prev_month"), prev_delay.alias("prev_avg_delay"),
        round2(F.col("avg_delay") - prev_delay).alias("change"))


def carrier_delay_on_same_routes(flights: DataFrame) -> DataFrame:
    """Per carrier: mean arrival delay, and the mean of what is usual on the routes of its flights."""
    used = flights.where(all_present(["origin", "dest", "carrier", "arr_delay"]))
    flown = used.groupBy("origin", "dest", "carrier").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("arr_delay").alias("_sum"))
    route = Window.partitionBy("origin", "dest")  # one row per carrier
    usual = F.sum("_sum").over(route) / F.sum("_n").over(route)
    n = F.sum("_n")
    return flown.withColumn("_usual", usual).groupBy("carrier").agg(
        n.alias("n_flights"), (F.sum("_sum") / n).alias("avg_delay"),
        (F.sum(F.col("_usual") * F.col("_n")) / n).alias("expected_delay"))
