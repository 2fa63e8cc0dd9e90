"""Estimates, audits, the route network, the delay model and the best-leg
change log, over the stored tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import audit, itineraries, legs, model, network, sketches, summaries
from tarmac.session import work_dir
from tarmac.sinks.storage import materialize
from tarmac.sources import feed
from tarmac.sources.tables import feed_lines, flight_records

LAST_TRAINING_DAY = "2008-09-30"


def approx_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten busiest airports from one bounded-memory pass."""
    return sketches.approx_top_airports(flight_records(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct directed routes."""
    return sketches.approx_distinct_routes(flight_records(spark, data_dir))


def approx_carrier_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: approximate median and 90th percentile of arrival delay."""
    return sketches.approx_carrier_delay_quantiles(flight_records(spark, data_dir))


def approx_itinerary_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quantiles of total delay over all itineraries, without listing them."""
    best = materialize(spark, legs.best_legs(flight_records(spark, data_dir)), "best-legs")
    return sketches.total_delay_quantiles(itineraries.total_delay_counts(best))


def stored_delay_sketches(spark: SparkSession, data_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Delay quantiles and number of routes of any periods, from one stored summary per day.

    By default all months and years with flights.  ``periods`` has ``period_start``
    and ``period_end``.
    """
    days = materialize(spark, summaries.daily_summaries(flight_records(spark, data_dir)), "daily-summaries")
    return summaries.delays_in_periods(days, summaries.calendar_periods(days) if periods is None else periods)


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delays by carrier, origin and month with all subtotals."""
    return summaries.delay_cube(flight_records(spark, data_dir))


DELAY_CUBE_SQL = """
SELECT carrier, origin, month, grouping(carrier) = 1 AS carrier_total, grouping(origin) = 1 AS origin_total,
       grouping(month) = 1 AS month_total, count(*) AS n_flights,
       floor(avg(dep_delay) FILTER (WHERE NOT isnan(dep_delay)) * 100 + 0.5) / 100 AS avg_dep_delay,
       floor(avg(arr_delay) FILTER (WHERE NOT isnan(arr_delay)) * 100 + 0.5) / 100 AS avg_arr_delay
FROM (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM flight_records) f
GROUP BY CUBE (carrier, origin, month)
"""


def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive source: rows loaded more than once as exact copies."""
    return audit.repeated_record_audit(flight_records(spark, data_dir))


REPEATED_RECORD_AUDIT_SQL = """
SELECT source, sum(c) AS n_rows, count(*) AS n_distinct, sum(c) - count(*) AS n_repeats,
       count(*) FILTER (WHERE c > 1) AS n_repeated_groups
FROM (SELECT flight_date, day_of_week, crs_dep_time, carrier_alt, carrier, flight_num, origin,
             dest, dep_delay, arr_delay, source, ingested_at, count(*) AS c
      FROM flight_records GROUP BY ALL) g
GROUP BY source
"""


def late_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive source: rows loaded more than 30 days after they flew."""
    return audit.late_load_audit(flight_records(spark, data_dir))


LATE_LOAD_AUDIT_SQL = """
SELECT source, count(*) AS n_rows, count(flight_date) AS n_dated,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - flight_date > 30) AS n_late,
       CAST(max(CAST(ingested_at AS DATE) - flight_date) AS INTEGER) AS max_lag_days
FROM flight_records GROUP BY source
"""


def min_hops_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least number of flown routes between every reachable pair of airports."""
    return network.min_hops(flight_records(spark, data_dir))


def arrival_delay_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        last_training_day: str = LAST_TRAINING_DAY) -> DataFrame:
    """Train the arrival-delay model on early flights, save it, score later ones."""
    rows = model.model_rows(flight_records(spark, data_dir))
    train_rows, test_rows = model.split_by_date(rows, last_training_day)
    # Fitting reads the training rows more than once (code indexing, then the
    # regression); keep the narrow rows cached for the fit only.
    train_rows = train_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = model.train(train_rows)
    finally:
        train_rows.unpersist()
    fitted.write().overwrite().save(model_dir or work_dir(spark, "arrival-delay-model"))
    return model.score(fitted, test_rows)


def best_leg_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legs-topic message that was a new best leg for its key on arrival."""
    msgs = feed_lines(spark, data_dir).where(F.col("topic") == "legs")
    decoded = feed.decode_messages(msgs, keep=["msg_id", "ts"])
    cands = feed.distinct_messages(legs.leg_candidates(decoded, extra=["msg_id", "ts"]))
    return legs.best_leg_changes(cands)


def _best_leg_changes_sql() -> str:
    from tarmac.plans.feed import DECODED_MESSAGES_SQL
    used = f"""
SELECT msg_id, ts, flight_date, origin, dest, CASE WHEN crs_dep_time <= 1200 THEN 'B' ELSE 'A' END AS ampm,
       crs_dep_time, carrier, flight_num, arr_delay
FROM ({DECODED_MESSAGES_SQL}) d
WHERE topic = 'legs' AND flight_date IS NOT NULL AND crs_dep_time IS NOT NULL
  AND carrier IS NOT NULL AND carrier <> '' AND flight_num IS NOT NULL AND flight_num <> ''
  AND origin IS NOT NULL AND origin <> '' AND dest IS NOT NULL AND dest <> ''
  AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)"""
    return f"""
WITH u AS ({used})
SELECT m.* FROM u m
WHERE NOT EXISTS (
  SELECT 1 FROM u e
  WHERE e.flight_date = m.flight_date AND e.origin = m.origin AND e.dest = m.dest AND e.ampm = m.ampm
    AND (e.ts < m.ts OR (e.ts = m.ts AND e.msg_id < m.msg_id))
    AND (e.arr_delay < m.arr_delay OR (e.arr_delay = m.arr_delay AND (
         e.crs_dep_time < m.crs_dep_time OR (e.crs_dep_time = m.crs_dep_time AND (
         e.carrier < m.carrier OR (e.carrier = m.carrier AND e.flight_num <= m.flight_num)))))))
"""


BEST_LEG_CHANGES_SQL = _best_leg_changes_sql()
