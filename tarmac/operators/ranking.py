"""Rankings over stored means.

All rankings run on already aggregated means (one row per key), so a window
partition holds at most the carriers of one airport or the destinations of
one origin, never raw flight rows.  With a cut ``k``, Spark inserts a
per-partition group limit before the shuffle (WindowGroupLimit), so only the
best k rows of each group leave each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.delays import mean_delay, origin_carrier_departure_delay, route_departure_delay, route_carrier_arrival_delay


def rank_by_delay(means: DataFrame, partition_cols: list[str], tie_cols: list[str],
                  k: int | None = None, descending: bool = False) -> DataFrame:
    """Number rows within ``partition_cols`` by ``avg_delay`` (ascending unless
    ``descending``), ties by ``tie_cols`` ascending; keep ranks <= k if given."""
    first = F.desc("avg_delay") if descending else F.asc("avg_delay")
    w = Window.partitionBy(*partition_cols).orderBy(first, *[F.asc(c) for c in tie_cols])
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def rank_origin_carriers(flights: DataFrame, k: int | None = None) -> DataFrame:
    """Carriers at each origin by mean departure delay, least delayed first."""
    means = origin_carrier_departure_delay(flights)
    return rank_by_delay(means, ["origin"], ["carrier"], k).select(
        "origin", "carrier", "avg_delay", "rank")


def rank_origin_destinations(flights: DataFrame, k: int | None = None) -> DataFrame:
    """Destinations from each origin by mean departure delay, least delayed first."""
    means = route_departure_delay(flights)
    return rank_by_delay(means, ["origin"], ["dest"], k).select(
        "origin", "dest", "avg_delay", "rank")


def rank_route_carriers(flights: DataFrame, k: int | None = None) -> DataFrame:
    """Carriers on each directed route by mean arrival delay, least delayed first."""
    means = route_carrier_arrival_delay(flights)
    return rank_by_delay(means, ["origin", "dest"], ["carrier"], k).select(
        "origin", "dest", "carrier", "avg_delay", "rank")


def carrier_worst_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per carrier, its k routes with the highest mean arrival delay."""
    means = mean_delay(flights, ["origin", "dest", "carrier"], "arr_delay", with_count=True)
    ranked = rank_by_delay(means, ["carrier"], ["origin", "dest"], k, descending=True)
    return ranked.select("carrier", "rank", "origin", "dest", "avg_delay", "n_flights")
