"""Checks that streaming and batch jobs keep the same tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import itineraries, reports, streams
from tarmac.schema import BEST_LEG_KEY
from tarmac.session import work_dir
from tarmac.sinks.storage import materialize

COMPARED = [
    (reports.origin_carrier_departure_delay, streams.stream_origin_carrier_departure_delay,
     ["origin", "carrier"]),
    (reports.route_departure_delay, streams.stream_route_departure_delay, ["origin", "dest"]),
    (reports.route_carrier_arrival_delay, streams.stream_route_carrier_arrival_delay,
     ["origin", "dest", "carrier"]),
    (itineraries.best_legs, streams.stream_best_legs, BEST_LEG_KEY),
]


def match_keys(batch: DataFrame, stream: DataFrame, keys: list[str]) -> DataFrame:
    """Each key with its values on both sides (null where it is missing) and a status."""
    values = [c for c in batch.columns if c not in keys]
    both = batch.select(*keys, F.struct(*values).alias("batch")).join(
        stream.select(*keys, F.struct(*values).alias("stream")), keys, "full_outer")
    status = (F.when(F.col("stream").isNull(), "batch_only").when(F.col("batch").isNull(), "stream_only")
              .when(F.col("batch") == F.col("stream"), "equal").otherwise("different"))
    return both.withColumn("status", status)


def batch_stream_comparison(spark: SparkSession, data_dir: str, differences: str | None = None) -> DataFrame:
    """Keys on which the batch and the streaming tables agree and disagree.

    The keys that disagree are written, with the values of both sides, to a
    folder per table below ``differences`` (by default a new work folder).
    """
    differences = differences or work_dir(spark, "table-differences")
    counts = []
    for batch_job, stream_job, keys in COMPARED:
        name = batch_job.__name__
        matched = materialize(spark, match_keys(batch_job(spark, data_dir), stream_job(spark, data_dir), keys), name)
        matched.where("status <> 'equal'").write.parquet(f"{differences}/{name}")
        counts.append(matched.agg(*[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in
                                    ("equal", "different", "batch_only", "stream_only")])
                      .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def _comparison_sql(name: str, batch: str, stream: str, keys: list[str]) -> str:
    on = " AND ".join(f"b.{k} = s.{k}" for k in keys)
    key = keys[0]
    return f"""
SELECT '{name}' AS table_name, count(*) FILTER (WHERE b = s) AS n_equal,
       count(*) FILTER (WHERE b.{key} IS NOT NULL AND s.{key} IS NOT NULL AND b <> s) AS n_different,
       count(*) FILTER (WHERE s.{key} IS NULL) AS n_batch_only,
       count(*) FILTER (WHERE b.{key} IS NULL) AS n_stream_only
FROM (SELECT * FROM ({batch})) b FULL JOIN (SELECT * FROM ({stream})) s ON {on}
"""


BATCH_STREAM_COMPARISON_SQL = " UNION ALL ".join(_comparison_sql(*case) for case in [
    ("origin_carrier_departure_delay", reports.ORIGIN_CARRIER_DEPARTURE_DELAY_SQL,
     streams.STREAM_ORIGIN_CARRIER_DEPARTURE_DELAY_SQL, ["origin", "carrier"]),
    ("route_departure_delay", reports.ROUTE_DEPARTURE_DELAY_SQL,
     streams.STREAM_ROUTE_DEPARTURE_DELAY_SQL, ["origin", "dest"]),
    ("route_carrier_arrival_delay", reports.ROUTE_CARRIER_ARRIVAL_DELAY_SQL,
     streams.STREAM_ROUTE_CARRIER_ARRIVAL_DELAY_SQL, ["origin", "dest", "carrier"]),
    ("best_legs", itineraries.BEST_LEGS_SQL, streams.STREAM_BEST_LEGS_SQL, BEST_LEG_KEY),
])
