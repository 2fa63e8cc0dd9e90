"""Field requirements and rejected-row accounting.

Each analysis uses a row only when every field it reads is present; a row
missing ``arr_delay`` still counts towards departure means and traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present, code_present, iso_weekday
from tarmac.schema import MEAN_DELAY_ANALYSES


def require_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Keep the rows where every field in ``fields`` is present."""
    return df.where(all_present(fields))


def rejected_counts(flights: DataFrame) -> DataFrame:
    """Rows each of the six mean-delay analyses rejects and uses.

    One scan computes all six pairs of counts (a single global aggregate with
    map-side partial counts), then the six results are unpivoted into rows.
    Columns: analysis, n_rejected, n_used.
    """
    aggs = []
    for name, keys, measure in MEAN_DELAY_ANALYSES:
        used = all_present(keys + [measure])
        aggs.append(F.count_if(~used).alias(f"{name}__rejected"))
        aggs.append(F.count_if(used).alias(f"{name}__used"))
    wide = flights.agg(*aggs)
    pairs = ", ".join(
        f"'{name}', `{name}__rejected`, `{name}__used`" for name, _, _ in MEAN_DELAY_ANALYSES)
    return wide.selectExpr(
        f"stack({len(MEAN_DELAY_ANALYSES)}, {pairs}) AS (analysis, n_rejected, n_used)")


def clean_flights(flights: DataFrame) -> DataFrame:
    """Each record once, with codes in one spelling, unusable values null, and how often it came."""
    def filled(text):
        return F.when(text != "", text)

    def number(name):
        return F.when(~F.isnan(name), F.col(name))

    weekday = F.coalesce(iso_weekday(F.col("flight_date")).cast("int"),
                         F.when(F.col("day_of_week").between(1, 7), F.col("day_of_week")))
    cleaned = flights.select(
        "flight_date", weekday.alias("day_of_week"), "crs_dep_time",
        filled(F.upper(F.trim("carrier"))).alias("carrier"),
        filled(F.regexp_replace(F.trim("flight_num"), "^0+(?=.)", "")).alias("flight_num"),
        *[filled(F.upper(F.trim(c))).alias(c) for c in ("origin", "dest")],
        *[number(c).alias(c) for c in ("dep_delay", "arr_delay")])
    return cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("n_records"))


def unknown_codes(used: DataFrame, known: DataFrame) -> DataFrame:
    """Codes in ``used`` (``table_name, code``) that ``known`` (``code``, distinct) lacks, and how often they occur.

    Case and blanks matter.  ``meant`` is the code in upper case without surrounding
    spaces, if that is known.  Missing and empty codes are skipped.
    """
    counted = used.where(code_present("code")).groupBy("table_name", "code").agg(F.count(F.lit(1)).alias("n_uses"))
    unknown = counted.join(known, "code", "left_anti").withColumn("_tidy", F.trim(F.upper("code")))
    return unknown.join(known.select(F.col("code").alias("_tidy"), F.col("code").alias("meant")), "_tidy", "left").select(
        "table_name", "code", "n_uses", "meant")
