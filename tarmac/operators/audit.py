"""Data-quality audits of the loaded flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import deal_out


def repeated_record_audit(flights: DataFrame) -> DataFrame:
    """Per source: rows, distinct rows, repeats and repeated groups.

    Two rows are copies when every column is equal (null equals null and
    NaN equals NaN, as in Spark grouping).  The first aggregate groups by
    all columns (a distributed count of each distinct row); the second sums
    those counts per source with map-side partial sums, so a source holding
    a third of all rows is still split across tasks.

    Nearly all rows differ, so they are dealt out before they are counted: a
    task that reads many small files would otherwise hold all their rows at
    once.  Fractions are left out of the dealing, as several forms of them are equal.
    """
    dealt = deal_out(flights, *[c for c, kind in flights.dtypes if kind not in ("double", "float")])
    copies = dealt.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_source = copies.groupBy("source").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("_n") > 1).alias("n_repeated_groups"))
    return per_source.select("source", "n_rows", "n_distinct",
                             (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
                             "n_repeated_groups")


LATE_LOAD_DAYS = 30


def late_load_audit(flights: DataFrame, late_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per source: rows, rows with a flight date, rows loaded more than
    ``late_days`` days after the flight date, and the largest lag in days.

    The lag is the calendar-day difference between the load day (of
    ``ingested_at``) and ``flight_date``.  One aggregate with map-side
    partial counts, so a source holding a third of all rows is still split
    across tasks.
    """
    lag = F.datediff(F.to_date("ingested_at"), F.col("flight_date"))
    return flights.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("flight_date").alias("n_dated"),
        F.count_if(lag > late_days).alias("n_late"),
        F.max(lag).alias("max_lag_days"))
