"""What was best among earlier events, or their sum: an as-of join as one sorted sweep.

Events and the rows that ask about them are merged, sorted by time for each key, and
a running best or total is carried along.  A key may hold a large part of all rows, so time is
cut into slices that are swept apart.  Each slice starts with the best of all earlier
ones, which takes one row per key and slice to find out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_before(rows: DataFrame, events: DataFrame, keys: list[str], slice_width: float,
                best: Callable[[Column], Column] = F.max, inclusive: bool = False) -> DataFrame:
    """``rows`` with ``found``: the best ``value`` of the events of their key up to then.

    Both sides have the ``keys`` and a numeric column ``at``; events have a ``value``
    too.  ``best`` is ``F.max`` or ``F.min`` over all events with a smaller ``at``
    than the row's, or an equal one if ``inclusive``.  ``found`` is null without
    such an event, and for rows with a null key or ``at``.  Repeats stay.
    """
    return _before(rows, events.withColumnRenamed("value", "found"), keys, slice_width, best, inclusive)


def totals_before(rows: DataFrame, events: DataFrame, keys: list[str], slice_width: float) -> DataFrame:
    """``rows`` with the sums of all further columns of the ``events`` of their key before ``at``.

    Both sides have the ``keys`` and a numeric column ``at``.  The sums are null where
    ``best_before`` finds nothing.
    """
    return _before(rows, events, keys, slice_width, F.sum, False)


def _before(rows: DataFrame, events: DataFrame, keys: list[str], slice_width: float,
            combine: Callable[[Column], Column], inclusive: bool) -> DataFrame:
    values = [c for c in events.columns if c not in [*keys, "at"]]
    combined = [combine(v).alias(v) for v in values]
    known = F.col("at").isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    piece = F.floor(F.col("at") / slice_width).alias("_slice")
    event = events.where(known).select(*keys, piece, "at", F.lit(0 if inclusive else 1).alias("_turn"), *values)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row")
    asked = rows.select(*keys, piece, "at", F.lit(1 if inclusive else 0).alias("_turn"), row)

    slices = event.groupBy(*keys, "_slice").agg(*combined).unionByName(
        asked.where(known).select(*keys, "_slice").distinct(), allowMissingColumns=True)
    slices = slices.groupBy(*keys, "_slice").agg(*combined)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "_slice", *[combine(v).over(earlier).alias(v) for v in values]).dropna("all", subset=values)
    # Without a time, a carried event comes first in its slice.
    merged = asked.where(known).unionByName(event, allowMissingColumns=True).unionByName(
        carried, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_slice").orderBy("at", "_turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = merged.select("_row", *[combine(v).over(so_far).alias(v) for v in values]).where("_row is not null")
    unknown = asked.where(~known).select("_row", *[F.lit(None).cast(swept.schema[v].dataType).alias(v) for v in values])
    return swept.unionByName(unknown).select("_row.*", *values)
