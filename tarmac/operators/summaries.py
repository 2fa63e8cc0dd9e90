"""Summaries that answer later questions without the flights: daily sketches and subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import code_present, number_present, round2

# Twice the accuracy that the stated bounds (2% in rank, 5% in routes) would need on average.
RANK_SIZE = 800       # of the quantile sketch: about 0.4% in rank
ROUTE_BITS = 14       # of the distinct counter: about 0.8%


def daily_summaries(flights: DataFrame) -> DataFrame:
    """One row of bounded size per flight date, which can be merged for any period.

    ``n_delays`` counts the arrival delays, ``delays`` sketches their distribution
    and ``routes`` the set of directed routes.  Both sketches are null without any.
    """
    delay = F.when(number_present("arr_delay"), F.col("arr_delay"))
    route = F.when(code_present("origin") & code_present("dest"), F.to_json(F.struct("origin", "dest")))
    return flights.where(F.col("flight_date").isNotNull()).groupBy("flight_date").agg(
        F.count(delay).alias("n_delays"), F.kll_sketch_agg_double(delay, RANK_SIZE).alias("delays"),
        F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"))


def calendar_periods(days: DataFrame) -> DataFrame:
    """Every month and year with a ``flight_date``: ``period_start, period_end``."""
    def period(unit: str, months: int) -> Column:
        start = F.trunc("flight_date", unit)
        return F.struct(start.alias("period_start"), F.date_sub(F.add_months(start, months), 1).alias("period_end"))

    return days.select(F.explode(F.array(period("month", 1), period("year", 12))).alias("period")).select(
        "period.*").distinct()


def delays_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Delays and routes of each period (``period_start, period_end``) from the daily summaries alone."""
    days = periods.where("period_start <= period_end").distinct().select(
        "period_start", "period_end", F.explode(F.sequence("period_start", "period_end")).alias("flight_date"))
    merged = days.join(summaries, "flight_date").groupBy("period_start", "period_end").agg(
        F.sum("n_delays").alias("n_delays"), F.kll_merge_agg_double("delays", RANK_SIZE).alias("delays"),
        F.hll_union_agg("routes").alias("routes"))

    def quantile(q: float) -> Column:
        return F.when(F.col("n_delays") > 0, F.kll_sketch_get_quantile_double("delays", F.lit(q)))

    return merged.select("period_start", "period_end", "n_delays", quantile(0.5).alias("p50"),
                         quantile(0.9).alias("p90"),
                         F.coalesce(F.hll_sketch_estimate("routes"), F.lit(0)).cast("double").alias("est_routes"))


def delay_cube(flights: DataFrame) -> DataFrame:
    """Flights and mean delays for every combination of carrier, origin and month, with all subtotals.

    The ``*_total`` columns tell subtotals from flights that lack a value.  Flights
    are summed up once; the eight levels are made from those sums.
    """
    keys = ["carrier", "origin", "month"]
    measures = ["dep_delay", "arr_delay"]
    fine = flights.select("carrier", "origin", F.trunc("flight_date", "month").alias("month"), *measures).groupBy(
        *keys).agg(F.count("*").alias("n_flights"), *[
            agg(F.when(number_present(m), F.col(m))).alias(f"{name}_{m}")
            for m in measures for agg, name in ((F.sum, "sum"), (F.count, "n"))])
    levels = fine.cube(*keys).agg(
        *[(F.grouping(k) == 1).alias(f"{k}_total") for k in keys], F.sum("n_flights").alias("n_flights"),
        *[round2(F.sum(f"sum_{m}") / F.nullif(F.sum(f"n_{m}"), F.lit(0))).alias(f"avg_{m}") for m in measures])
    return levels.select(*keys, *[f"{k}_total" for k in keys], "n_flights", *[f"avg_{m}" for m in measures])
