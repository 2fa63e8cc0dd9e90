"""Airport and route traffic counts.

An airport's traffic is the number of rows naming it as origin plus the
number naming it as destination.  Each endpoint is tested on its own: a row
with only a destination still counts that airport.  Codes are taken as
stored, so case and blanks matter.

The endpoint rows are produced with an in-stage generator (two rows per
flight, no second scan) and counted with a partial aggregate before the
shuffle, so even an airport holding a third of all rows ships one partial
count per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import code_present


def airport_visits(flights: DataFrame, origin: str = "origin", dest: str = "dest") -> DataFrame:
    """One row per present endpoint: (airport)."""
    return (flights.select(F.explode(F.array(F.col(origin), F.col(dest))).alias("airport"))
            .where(code_present("airport")))


def airport_traffic(flights: DataFrame, origin: str = "origin", dest: str = "dest") -> DataFrame:
    """Departures plus arrivals per airport: (airport, n_flights)."""
    return (airport_visits(flights, origin, dest)
            .groupBy("airport").agg(F.count(F.lit(1)).alias("n_flights")))


def ranked_top(counts: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``counts`` under ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k
    (TakeOrderedAndProject): each partition keeps its own k best rows, so
    only k rows per partition reach the final merge.  The numbering window
    then runs over those k rows alone.
    """
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest airports: (rank, airport, n_flights), ties by code."""
    ranked = ranked_top(airport_traffic(flights), k, [F.desc("n_flights"), F.asc("airport")])
    return ranked.select("rank", "airport", "n_flights")


def airport_popularity(flights: DataFrame) -> DataFrame:
    """Every airport ranked by traffic, busiest first, with its share.

    The ranking window runs on the per-airport counts, one row per airport
    code, so its single sorted partition holds as many rows as there are
    airports, whatever the number of flights.
    """
    counts = airport_traffic(flights)
    order = [F.desc("n_flights"), F.asc("airport")]
    ranked = counts.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "airport", "n_flights",
        (F.col("n_flights") / F.sum("n_flights").over(Window.partitionBy())).alias("share"))
    return ranked


def daily_airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport per flight date."""
    f = flights.where(F.col("flight_date").isNotNull())
    ends = f.select("flight_date", F.inline(F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(code_present("airport"))
    agg = ends.groupBy("airport", "flight_date").agg(
        F.sum("dep").cast("long").alias("n_departures"),
        F.sum("arr").cast("long").alias("n_arrivals"))
    return agg.select("airport", "flight_date", "n_departures", "n_arrivals",
                      (F.col("n_departures") + F.col("n_arrivals")).alias("n_flights"))


def route_traffic(flights: DataFrame) -> DataFrame:
    """Rows per directed route with both codes present: (origin, dest, n_flights)."""
    used = flights.where(code_present("origin") & code_present("dest"))
    return used.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n_flights"))


def top_routes_by_traffic(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed routes: (rank, origin, dest, n_flights)."""
    ranked = ranked_top(route_traffic(flights), k,
                        [F.desc("n_flights"), F.asc("origin"), F.asc("dest")])
    return ranked.select("rank", "origin", "dest", "n_flights")


def carrier_route_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of the rows on each directed route.

    The route total is a window sum over the per-(route, carrier) counts, so
    each window partition holds one route's carriers only.
    """
    used = flights.where(code_present("origin") & code_present("dest") & code_present("carrier"))
    counts = used.groupBy("origin", "dest", "carrier").agg(F.count(F.lit(1)).alias("n_flights"))
    route_total = F.sum("n_flights").over(Window.partitionBy("origin", "dest"))
    out = counts.withColumn("route_flights", route_total.cast("long"))
    return out.select("origin", "dest", "carrier", "n_flights", "route_flights",
                      (F.col("n_flights") / F.col("route_flights")).alias("share"))
