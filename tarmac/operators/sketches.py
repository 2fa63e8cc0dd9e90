"""Estimates computed in one pass with memory that does not grow with the data.

* Heavy hitters (busiest airports): a frequent-items sketch (``approx_top_k``).
* Distinct routes: HyperLogLog++ (``approx_count_distinct``).
* Quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose rank
  error is at most n / accuracy.  Quantiles over all itineraries are read from
  the number of itineraries per total delay instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import code_present, number_present
from tarmac.operators.traffic import airport_visits, ranked_top

QUANTILE_ACCURACY = 10000


def approx_top_airports(flights: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Estimated k busiest airports: (rank, airport, est_flights).

    The summary tracks ``tracked`` codes.  With fewer codes than that its counts
    are exact; beyond it an estimate is off by about 1 / ``tracked`` of all visits.
    """
    top = airport_visits(flights).agg(F.expr(f"approx_top_k(airport, {int(k)}, {int(tracked)})").alias("top"))
    found = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("airport"), F.col("t.count").cast("double").alias("est_flights"))
    ranked = ranked_top(found, k, [F.desc("est_flights"), F.asc("airport")])
    return ranked.select("rank", "airport", "est_flights")


def approx_distinct_routes(flights: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct directed routes: (est_routes)."""
    used = flights.where(code_present("origin") & code_present("dest"))
    return used.agg(F.approx_count_distinct(F.struct("origin", "dest"), rsd)
                    .cast("double").alias("est_routes"))


def approx_carrier_delay_quantiles(flights: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per carrier: exact count and approximate median and 90th percentile of
    arrival delay."""
    used = flights.where(code_present("carrier") & number_present("arr_delay"))
    agg = used.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("arr_delay", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("carrier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def total_delay_quantiles(counts: DataFrame) -> DataFrame:
    """Itinerary count and p50, p90, p99 of total delay, from itineraries per total delay.

    Delays are whole minutes, so ``counts`` has few rows however many trips it
    stands for, and one task can put them in order.
    """
    so_far = Window.orderBy("total_delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("total_delay", F.sum("n_itineraries").over(so_far).alias("_upto"),
                           F.sum("n_itineraries").over(Window.partitionBy()).alias("_n"))
    return ranked.agg(
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("n_itineraries"),
        *[F.min(F.when(F.col("_upto") >= F.ceil(F.col("_n") * q), F.col("total_delay"))).alias(name)
          for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])
