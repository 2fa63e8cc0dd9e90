"""Batch jobs over topic messages and line extracts of the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.traffic import airport_traffic
from tarmac.schema import FLIGHT_FIELDS, LAYOUTS
from tarmac.sinks.text import delay_lines
from tarmac.sources import feed
from tarmac.sources.tables import feed_lines, flight_records


def decode_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message decoded into typed flight fields by its topic's layout."""
    return feed.decode_flight_lines(feed_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages that do not decode cleanly, with their raw line."""
    return feed.quarantine_bad_lines(feed_lines(spark, data_dir))


def airport_traffic_from_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals per airport from the route messages."""
    routes = feed.route_endpoints(feed_lines(spark, data_dir), distinct=True)
    return airport_traffic(routes)


def delay_lines_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table as nine-field extract lines, one per row."""
    return delay_lines(flight_records(spark, data_dir))


# --- the same questions in SQL -------------------------------------------------

_DUCK_TYPES = {"date": "DATE", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}


def _sql_parse(dtype: str, f: str) -> str:
    if dtype == "date":
        return (f"CASE WHEN regexp_matches({f}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
                f"THEN TRY_CAST({f} AS DATE) END")
    if dtype == "int":
        return f"CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS INTEGER) END"
    if dtype == "double":
        return (f"CASE WHEN regexp_matches({f}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
                f"AND isfinite(TRY_CAST({f} AS DOUBLE)) THEN TRY_CAST({f} AS DOUBLE) END")
    return f"NULLIF({f}, '')"


def _sql_field(topic: str, name: str) -> str | None:
    layout = LAYOUTS[topic]
    if name not in layout:
        return None
    return f"fs[{layout.index(name) + 1}]"


def _decode_sql() -> str:
    cols = []
    for name, dtype in FLIGHT_FIELDS:
        t = dtype.simpleString()
        whens = [f"WHEN topic = '{topic}' THEN {_sql_parse(t, _sql_field(topic, name))}"
                 for topic in LAYOUTS if _sql_field(topic, name)]
        cols.append(f"CAST(CASE {' '.join(whens)} END AS {_DUCK_TYPES[t]}) AS {name}")
    return ("SELECT msg_id, topic, " + ", ".join(cols) +
            ", CAST(len(fs) AS INTEGER) AS n_fields "
            "FROM (SELECT DISTINCT msg_id, topic, string_split(line, ',') AS fs FROM feed_lines) m")


def _bad_sql() -> str:
    whens = []
    for topic, layout in LAYOUTS.items():
        checks = [f"len(fs) < {len(layout)}"]
        for name in layout:
            t = dict(FLIGHT_FIELDS)[name].simpleString()
            if t == "string":
                continue
            f = _sql_field(topic, name)
            checks.append(f"({f} IS NOT NULL AND {f} <> '' AND ({_sql_parse(t, f)}) IS NULL)")
        whens.append(f"WHEN topic = '{topic}' THEN {' OR '.join(checks)}")
    return f"CASE {' '.join(whens)} ELSE true END"


DECODE_FLIGHT_LINES_SQL = _decode_sql()

# Every distinct message with its typed fields and a bad-line flag; the
# streaming jobs' statements build on it.
DECODED_MESSAGES_SQL = (
    _decode_sql().replace("SELECT msg_id, topic, ", "SELECT msg_id, topic, ts, line, ", 1)
    .replace(", CAST(len(fs) AS INTEGER) AS n_fields ",
             f", CAST(len(fs) AS INTEGER) AS n_fields, {_bad_sql()} AS bad ", 1)
    .replace("SELECT DISTINCT msg_id, topic, string_split", "SELECT DISTINCT msg_id, topic, ts, line, string_split", 1))

QUARANTINE_BAD_LINES_SQL = f"""
SELECT msg_id, topic, line, CAST(len(fs) AS INTEGER) AS n_fields
FROM (SELECT DISTINCT msg_id, topic, line, string_split(line, ',') AS fs FROM feed_lines) m
WHERE {_bad_sql()}
"""

AIRPORT_TRAFFIC_FROM_ROUTES_SQL = """
SELECT airport, count(*) AS n_flights FROM (
  SELECT string_split(line, ',')[1] AS airport FROM (SELECT DISTINCT msg_id, topic, line FROM feed_lines) m WHERE topic = 'routes'
  UNION ALL
  SELECT string_split(line, ',')[2] FROM (SELECT DISTINCT msg_id, topic, line FROM feed_lines) m WHERE topic = 'routes')
WHERE airport IS NOT NULL AND airport <> ''
GROUP BY airport
"""

DELAY_LINES_EXTRACT_SQL = """
SELECT concat_ws(',',
  coalesce(strftime(flight_date, '%Y-%m-%d'), ''),
  coalesce(CAST(day_of_week AS VARCHAR), ''),
  coalesce(lpad(CAST(crs_dep_time AS VARCHAR), 4, '0'), ''),
  coalesce(carrier_alt, ''), coalesce(carrier, ''), coalesce(origin, ''), coalesce(dest, ''),
  CASE WHEN dep_delay IS NULL OR isnan(dep_delay) THEN '' ELSE printf('%.2f', dep_delay) END,
  CASE WHEN arr_delay IS NULL OR isnan(arr_delay) THEN '' ELSE printf('%.2f', arr_delay) END) AS line
FROM flight_records
"""
