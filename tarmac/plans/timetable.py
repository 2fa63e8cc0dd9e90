"""Jobs over the scheduled and actual times in the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import timetable as ops
from tarmac.plans.archives import archive_table
from tarmac.sources.tables import trip_requests


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.timetable(archive_table(spark, data_dir, ops.HEADERS))


def same_day_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections of 45 to 180 minutes through each airport, and how often they were missed."""
    return ops.short_connections(_flights(spark, data_dir))


def delay_known_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with the latest arrival delay seen at its origin before it was due to leave."""
    return ops.last_known_delay(_flights(spark, data_dir))


def earliest_arrival_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip request's earliest arrival with up to three flights, with the journey."""
    return ops.earliest_journeys(spark, _flights(spark, data_dir), trip_requests(spark, data_dir))
