"""Least-delayed legs.

A best leg is, for each (flight_date, origin, dest, ampm), the flight with the
least arrival delay; ties go to the earlier scheduled time, then the smaller
carrier code, then the smaller flight number compared as text ('0412' <
'412').  A flight qualifies only when all seven leg fields are present.

The arg-min is one aggregate, ``min(struct(arr_delay, crs_dep_time, carrier,
flight_num))``: it is decomposable, so Spark keeps a partial minimum per key in
each map task and only those partial rows are shuffled.  Ties are decided by
the struct order, so the answer never depends on row order, partitioning or
repeats, and the same function serves batch, streaming and incremental
merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present, half_day
from tarmac.schema import BEST_LEG_COLUMNS, BEST_LEG_KEY, LEG_FIELDS

LEG_ORDER = ["arr_delay", "crs_dep_time", "carrier", "flight_num"]


def with_half_day(flights: DataFrame) -> DataFrame:
    """The rows with their half-day ``ampm`` (B up to noon, A after)."""
    return flights.withColumn("ampm", half_day("crs_dep_time"))


def leg_candidates(flights: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flights with all seven leg fields present, with their half-day."""
    extra = extra or []
    used = flights.where(all_present(LEG_FIELDS))
    return used.select(*extra, "flight_date", "origin", "dest",
                       half_day("crs_dep_time").alias("ampm"),
                       "crs_dep_time", "carrier", "flight_num", "arr_delay")


def leg_order_key() -> F.Column:
    """The comparison value of a leg: smaller is better."""
    return F.struct(*[F.col(c) for c in LEG_ORDER])


def pick_best(legs: DataFrame) -> DataFrame:
    """Reduce candidate legs (BEST_LEG_COLUMNS) to one best leg per key."""
    best = legs.groupBy(*BEST_LEG_KEY).agg(F.min(leg_order_key()).alias("_best"))
    return best.select(*BEST_LEG_KEY, *[F.col(f"_best.{c}").alias(c) for c in LEG_ORDER]) \
        .select(*BEST_LEG_COLUMNS)


def best_legs(flights: DataFrame) -> DataFrame:
    """The best leg per (flight_date, origin, dest, ampm)."""
    return pick_best(leg_candidates(flights))


def carrier_best_leg_wins(best: DataFrame) -> DataFrame:
    """How many best legs each carrier holds, by half-day."""
    return best.groupBy("carrier", "ampm").agg(F.count(F.lit(1)).alias("n_wins"))


def best_leg_changes(messages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Messages that became the current best leg of their key when they arrived.

    ``messages`` holds one row per distinct message with msg_id, ts and the
    leg columns.  Arrival order is (ts, msg_id).  A message is logged when no
    earlier message shares its key or when it is strictly better than all of
    them.  The running minimum is a window over the messages of one key
    (bounded by the flights of one route, day and half-day), computed over
    the preceding rows only.  ``known`` holds the best leg so far of each key
    (BEST_LEG_COLUMNS), which messages must beat too.
    """
    w = (Window.partitionBy(*BEST_LEG_KEY).orderBy("ts", "msg_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior_best = F.min(leg_order_key()).over(w)
    flagged = messages.withColumn("_prior", prior_best)
    if known is not None:
        flagged = flagged.join(known.select(*BEST_LEG_KEY, leg_order_key().alias("_known")), BEST_LEG_KEY, "left")
        flagged = flagged.withColumn("_prior", F.least("_prior", "_known"))
    logged = flagged.where(F.col("_prior").isNull() | (leg_order_key() < F.col("_prior")))
    return logged.select("msg_id", "ts", *BEST_LEG_COLUMNS)
