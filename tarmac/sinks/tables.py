"""Keyed Parquet tables and versioned, atomically published outputs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tarmac.sinks.storage import list_names, read_marker, write_marker

COMMITS = "_commits"


def write_keyed_table(df: DataFrame, path: str, keys: list[str],
                      partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Store a table for lookup by key.

    Rows are range-partitioned and sorted on the key, so every file covers a
    narrow key range and Parquet min/max statistics let a lookup by key skip
    all other files and row groups.  ``fmt`` names any file format the
    session can write (Parquet by default; ORC keeps the same statistics).
    """
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}"


def commit_version(spark: SparkSession, root: str, version: str, note: str = "") -> None:
    """Publish ``version`` under ``root``: one small marker file, created last."""
    write_marker(spark, f"{root}/{COMMITS}/{version}", note or version)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    return [n for n in list_names(spark, f"{root}/{COMMITS}") if not n.startswith(".")]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version, or None when nothing is published."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def commit_note(spark: SparkSession, root: str, version: str) -> str | None:
    return read_marker(spark, f"{root}/{COMMITS}/{version}")
