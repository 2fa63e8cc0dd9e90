"""Text outputs: headerless comma-separated extracts and tab-separated reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import fixed2, hhmm
from tarmac.schema import LAYOUTS


def csv_line(fields: list[Column]) -> Column:
    """Join fields with single commas; a null field prints as empty.

    Unlike ``concat_ws`` on raw columns, a null never drops its position.
    """
    return F.concat_ws(",", *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])


def field_text(name: str) -> Column:
    """A typed flight field as it is printed in a line: dates as yyyy-MM-dd,
    scheduled times as four digits, delays with exactly two decimals, codes
    and numbers verbatim; null (or NaN) prints as an empty field."""
    if name == "flight_date":
        return F.date_format("flight_date", "yyyy-MM-dd")
    if name == "crs_dep_time":
        return hhmm("crs_dep_time")
    if name in ("dep_delay", "arr_delay"):
        return fixed2(name)
    return F.col(name)


def layout_line(layout: str) -> Column:
    """The headerless comma-separated line of a flight row in ``layout``
    (routes, legs, delays or extract)."""
    return csv_line([field_text(name) for name in LAYOUTS[layout]])


def extract_line(df: DataFrame) -> Column:
    """The nine-field extract layout of a typed flight row."""
    return layout_line("extract")


def delay_lines(flights: DataFrame) -> DataFrame:
    """One extract line per flight row, repeats included: (line)."""
    return flights.select(extract_line(flights).alias("line"))


def write_flights(flights: DataFrame, path: str, layout: str, mode: str = "overwrite") -> None:
    """Write flight rows as headerless comma-separated lines in ``layout``."""
    flights.select(layout_line(layout).alias("line")).write.mode(mode).text(path)


def publish_flights(flights: DataFrame, layout: str, fmt: str = "text",
                    options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Publish each flight row as one unkeyed message in ``layout``.

    ``fmt="kafka"`` writes to a topic (options: ``kafka.bootstrap.servers``,
    ``topic``; every record must be acknowledged, and a failed send fails
    the job); ``fmt="text"`` appends the messages to a folder that a file
    stream can watch.
    """
    values = flights.select(layout_line(layout).alias("value"))
    if fmt == "kafka":
        opts = {"kafka.acks": "all", **(options or {})}
        values.write.format("kafka").options(**opts).save()
    else:
        values.write.mode("append").text(path)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column text DataFrame as plain text files."""
    lines.write.mode(mode).text(path)


def report_lines(df: DataFrame, keys: list[str], value: str,
                 label: str | None = None) -> DataFrame:
    """``k1,k2<TAB>value`` lines, globally sorted by the keys; with ``label``,
    that column is printed in place of the keys (a day name for a weekday)."""
    shown = [label] if label else keys
    key_text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in shown])
    ordered = df.orderBy(*keys)
    return ordered.select(F.concat(key_text, F.lit("\t"), F.col(value).cast("string")).alias("line"))


def write_report(df: DataFrame, path: str, keys: list[str], value: str) -> None:
    """Write a sorted key/value report.

    The sort is a range-partitioned global sort, so part files are in key
    order and together form one ordered report.
    """
    report_lines(df, keys, value).write.mode("overwrite").text(path)
