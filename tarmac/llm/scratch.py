"""Keep disks free while a job works through more data than its input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
HASHED_SIDE = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession):
    """Delete shuffle files when their query ends instead of at some later garbage collection."""
    return _setting(spark, FREE_SHUFFLES, "true")


def short_sides_hashed(spark: SparkSession):
    """Join by hashing instead of sorting where every partition of one side turns out to be small."""
    return _setting(spark, HASHED_SIDE, "64m")


def batches_of_rows(spark: SparkSession):
    """Send rows to Python by number alone.

    With a limit in bytes Spark measures a batch anew for each row, which takes most of
    the time where millions of short rows are sent.
    """
    return _setting(spark, BATCH_BYTES, str(2 ** 31 - 1))
