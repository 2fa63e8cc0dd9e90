"""Readers for the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Column selection and filters applied later reach the Parquet scan, so
    callers select only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_requests")
