"""Batch reports over the typed flight table.

Each function takes a session and the folder holding the input tables and
returns the report as a DataFrame; nothing is collected.  Next to each job is
its statement in plain SQL over the same tables (``*_SQL``), written
independently of the Spark code; the test-suite runs it in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import delays, quality, ranking, traffic
from tarmac.sources.tables import flight_records


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_records(spark, data_dir)


# Shared SQL fragments: presence tests and the half-up rounding rule.
_CODE = "({c} IS NOT NULL AND {c} <> '')"
_NUM = "({c} IS NOT NULL AND NOT isnan({c}))"


def _code(c: str) -> str:
    return _CODE.format(c=c)


def _num(c: str) -> str:
    return _NUM.format(c=c)


def _r2(x: str) -> str:
    return f"floor(({x}) * 100 + 0.5) / 100"


# --- traffic -----------------------------------------------------------------

def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals for every airport code."""
    return traffic.airport_traffic(_flights(spark, data_dir))


AIRPORT_TRAFFIC_SQL = f"""
SELECT airport, count(*) AS n_flights
FROM (SELECT origin AS airport FROM flight_records UNION ALL SELECT dest FROM flight_records)
WHERE {_code('airport')}
GROUP BY airport
"""


def top_airports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest airports, ranked, ties by code."""
    return traffic.top_airports(_flights(spark, data_dir), k)


TOP_AIRPORTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, airport) AS INTEGER) AS rank, airport, n_flights
FROM ({AIRPORT_TRAFFIC_SQL}) t
ORDER BY n_flights DESC, airport
LIMIT 10
"""


def airport_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport ranked by traffic with its share of all traffic."""
    return traffic.airport_popularity(_flights(spark, data_dir))


AIRPORT_POPULARITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, airport) AS INTEGER) AS rank, airport, n_flights,
       n_flights / sum(n_flights) OVER () AS share
FROM ({AIRPORT_TRAFFIC_SQL}) t
"""


def daily_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport per flight date."""
    return traffic.daily_airport_traffic(_flights(spark, data_dir))


DAILY_AIRPORT_TRAFFIC_SQL = f"""
SELECT airport, flight_date, sum(dep) AS n_departures, sum(arr) AS n_arrivals,
       sum(dep) + sum(arr) AS n_flights
FROM (SELECT origin AS airport, flight_date, 1 AS dep, 0 AS arr FROM flight_records
      UNION ALL SELECT dest, flight_date, 0, 1 FROM flight_records)
WHERE {_code('airport')} AND flight_date IS NOT NULL
GROUP BY airport, flight_date
"""


def top_routes_by_traffic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k directed routes with the most flight rows."""
    return traffic.top_routes_by_traffic(_flights(spark, data_dir), k)


TOP_ROUTES_BY_TRAFFIC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, n_flights
FROM (SELECT origin, dest, count(*) AS n_flights FROM flight_records
      WHERE {_code('origin')} AND {_code('dest')} GROUP BY origin, dest) t
ORDER BY n_flights DESC, origin, dest
LIMIT 10
"""


def carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the flights on each directed route."""
    return traffic.carrier_route_share(_flights(spark, data_dir))


CARRIER_ROUTE_SHARE_SQL = f"""
SELECT origin, dest, carrier, n_flights, route_flights, n_flights / route_flights AS share
FROM (SELECT origin, dest, carrier, n_flights,
             sum(n_flights) OVER (PARTITION BY origin, dest) AS route_flights
      FROM (SELECT origin, dest, carrier, count(*) AS n_flights FROM flight_records
            WHERE {_code('origin')} AND {_code('dest')} AND {_code('carrier')}
            GROUP BY origin, dest, carrier) c) t
"""


# --- means -------------------------------------------------------------------

def _mean_sql(keys: list[str], measure: str, extra_where: str = "") -> str:
    conds = [_code(k) if k != "day_of_week" else "day_of_week BETWEEN 1 AND 7" for k in keys]
    conds.append(_num(measure))
    if extra_where:
        conds.append(extra_where)
    k = ", ".join(keys)
    return (f"SELECT {k}, {_r2(f'avg({measure})')} AS avg_delay FROM flight_records "
            f"WHERE {' AND '.join(conds)} GROUP BY {k}")


def carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier, rounded half up to two places."""
    return delays.carrier_arrival_delay(_flights(spark, data_dir))


CARRIER_ARRIVAL_DELAY_SQL = _mean_sql(["carrier"], "arr_delay")


def weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per observed weekday, labelled by name."""
    return delays.weekday_arrival_delay(_flights(spark, data_dir))


WEEKDAY_ARRIVAL_DELAY_SQL = f"""
SELECT day_of_week,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week] AS day_name,
       {_r2('avg(arr_delay)')} AS avg_delay
FROM flight_records
WHERE day_of_week BETWEEN 1 AND 7 AND {_num('arr_delay')}
GROUP BY day_of_week
"""


def origin_carrier_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per origin airport and carrier."""
    return delays.origin_carrier_departure_delay(_flights(spark, data_dir))


ORIGIN_CARRIER_DEPARTURE_DELAY_SQL = _mean_sql(["origin", "carrier"], "dep_delay")


def route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per directed route."""
    return delays.route_departure_delay(_flights(spark, data_dir))


ROUTE_DEPARTURE_DELAY_SQL = _mean_sql(["origin", "dest"], "dep_delay")


def route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per directed route."""
    return delays.route_arrival_delay(_flights(spark, data_dir))


ROUTE_ARRIVAL_DELAY_SQL = _mean_sql(["origin", "dest"], "arr_delay")


def route_carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per directed route and carrier."""
    return delays.route_carrier_arrival_delay(_flights(spark, data_dir))


ROUTE_CARRIER_ARRIVAL_DELAY_SQL = _mean_sql(["origin", "dest", "carrier"], "arr_delay")


def rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each mean-delay analysis rejects for missing fields, and uses."""
    return quality.rejected_counts(_flights(spark, data_dir))


def _rejected_sql() -> str:
    parts = []
    checks = {
        "carrier_arrival_delay": [_code("carrier"), _num("arr_delay")],
        "weekday_arrival_delay": ["day_of_week BETWEEN 1 AND 7", _num("arr_delay")],
        "origin_carrier_departure_delay": [_code("origin"), _code("carrier"), _num("dep_delay")],
        "route_departure_delay": [_code("origin"), _code("dest"), _num("dep_delay")],
        "route_arrival_delay": [_code("origin"), _code("dest"), _num("arr_delay")],
        "route_carrier_arrival_delay": [_code("origin"), _code("dest"), _code("carrier"),
                                        _num("arr_delay")],
    }
    for name, conds in checks.items():
        used = " AND ".join(conds)
        parts.append(f"SELECT '{name}' AS analysis, count(*) FILTER (WHERE NOT coalesce({used}, false)) "
                     f"AS n_rejected, count(*) FILTER (WHERE coalesce({used}, false)) AS n_used "
                     f"FROM flight_records")
    return "\nUNION ALL\n".join(parts)


REJECTED_COUNTS_SQL = _rejected_sql()


def carrier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: flights, delay counts and both mean delays."""
    return delays.carrier_summary(_flights(spark, data_dir))


CARRIER_SUMMARY_SQL = f"""
SELECT carrier, count(*) AS n_flights,
       count(*) FILTER (WHERE {_num('dep_delay')}) AS n_dep_delay,
       count(*) FILTER (WHERE {_num('arr_delay')}) AS n_arr_delay,
       {_r2(f"avg(dep_delay) FILTER (WHERE {_num('dep_delay')})")} AS avg_dep_delay,
       {_r2(f"avg(arr_delay) FILTER (WHERE {_num('arr_delay')})")} AS avg_arr_delay
FROM flight_records WHERE {_code('carrier')}
GROUP BY carrier
"""


def airport_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: departures, arrivals and the two mean delays."""
    return delays.airport_delay_profile(_flights(spark, data_dir))


AIRPORT_DELAY_PROFILE_SQL = f"""
SELECT airport,
       count(*) FILTER (WHERE is_dep) AS n_departures,
       count(*) FILTER (WHERE NOT is_dep) AS n_arrivals,
       {_r2(f"avg(delay) FILTER (WHERE is_dep AND {_num('delay')})")} AS avg_dep_delay,
       {_r2(f"avg(delay) FILTER (WHERE NOT is_dep AND {_num('delay')})")} AS avg_arr_delay
FROM (SELECT origin AS airport, true AS is_dep, dep_delay AS delay FROM flight_records
      UNION ALL SELECT dest, false, arr_delay FROM flight_records)
WHERE {_code('airport')}
GROUP BY airport
"""


def half_day_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per route for morning and afternoon departures."""
    return delays.half_day_route_delay(_flights(spark, data_dir))


HALF_DAY_ROUTE_DELAY_SQL = f"""
SELECT origin, dest, CASE WHEN crs_dep_time <= 1200 THEN 'B' ELSE 'A' END AS ampm,
       count(*) AS n_flights, {_r2('avg(arr_delay)')} AS avg_delay
FROM flight_records
WHERE {_code('origin')} AND {_code('dest')} AND crs_dep_time IS NOT NULL AND {_num('arr_delay')}
GROUP BY ALL
"""


def weekday_route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per route and reported weekday."""
    return delays.weekday_route_departure_delay(_flights(spark, data_dir))


WEEKDAY_ROUTE_DEPARTURE_DELAY_SQL = f"""
SELECT origin, dest, day_of_week, count(*) AS n_flights, {_r2('avg(dep_delay)')} AS avg_delay
FROM flight_records
WHERE {_code('origin')} AND {_code('dest')} AND day_of_week BETWEEN 1 AND 7 AND {_num('dep_delay')}
GROUP BY origin, dest, day_of_week
"""


def route_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per route and calendar month."""
    return delays.route_delay_by_month(_flights(spark, data_dir))


ROUTE_DELAY_BY_MONTH_SQL = f"""
SELECT origin, dest, CAST(date_trunc('month', flight_date) AS DATE) AS month,
       count(*) AS n_flights, {_r2('avg(arr_delay)')} AS avg_delay
FROM flight_records
WHERE flight_date IS NOT NULL AND {_code('origin')} AND {_code('dest')} AND {_num('arr_delay')}
GROUP BY ALL
"""


# --- rankings ----------------------------------------------------------------

def rank_origin_carriers(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Carriers at each origin ranked by mean departure delay."""
    return ranking.rank_origin_carriers(_flights(spark, data_dir), k)


RANK_ORIGIN_CARRIERS_SQL = f"""
SELECT origin, carrier, avg_delay,
       CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_delay, carrier) AS INTEGER) AS rank
FROM ({ORIGIN_CARRIER_DEPARTURE_DELAY_SQL}) m
"""


def rank_origin_destinations(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Destinations from each origin ranked by mean departure delay."""
    return ranking.rank_origin_destinations(_flights(spark, data_dir), k)


RANK_ORIGIN_DESTINATIONS_SQL = f"""
SELECT origin, dest, avg_delay,
       CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_delay, dest) AS INTEGER) AS rank
FROM ({ROUTE_DEPARTURE_DELAY_SQL}) m
"""


def rank_route_carriers(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Carriers on each route ranked by mean arrival delay."""
    return ranking.rank_route_carriers(_flights(spark, data_dir), k)


RANK_ROUTE_CARRIERS_SQL = f"""
SELECT origin, dest, carrier, avg_delay,
       CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY avg_delay, carrier) AS INTEGER) AS rank
FROM ({ROUTE_CARRIER_ARRIVAL_DELAY_SQL}) m
"""


def carrier_worst_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per carrier, the k routes with its highest mean arrival delay."""
    return ranking.carrier_worst_routes(_flights(spark, data_dir), k)


CARRIER_WORST_ROUTES_SQL = f"""
SELECT carrier, rank, origin, dest, avg_delay, n_flights FROM (
  SELECT carrier, origin, dest, avg_delay, n_flights,
         CAST(row_number() OVER (PARTITION BY carrier ORDER BY avg_delay DESC, origin, dest) AS INTEGER) AS rank
  FROM (SELECT origin, dest, carrier, count(*) AS n_flights, {_r2('avg(arr_delay)')} AS avg_delay
        FROM flight_records
        WHERE {_code('origin')} AND {_code('dest')} AND {_code('carrier')} AND {_num('arr_delay')}
        GROUP BY origin, dest, carrier) m) r
WHERE rank <= 10
"""


# --- further delay views -------------------------------------------------------

def route_on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flights per route and carrier arriving at most 15 minutes late."""
    return delays.route_on_time_share(_flights(spark, data_dir))


ROUTE_ON_TIME_SHARE_SQL = f"""
SELECT origin, dest, carrier, count(*) AS n_flights,
       count(*) FILTER (WHERE arr_delay <= 15) AS n_on_time,
       count(*) FILTER (WHERE arr_delay <= 15) / count(*) AS share
FROM flight_records
WHERE {_code('origin')} AND {_code('dest')} AND {_code('carrier')} AND {_num('arr_delay')}
GROUP BY origin, dest, carrier
"""


def carrier_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure and arrival delay per carrier and calendar month."""
    return delays.carrier_delay_by_month(_flights(spark, data_dir))


CARRIER_DELAY_BY_MONTH_SQL = f"""
SELECT carrier, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS n_flights,
       {_r2(f"avg(dep_delay) FILTER (WHERE {_num('dep_delay')})")} AS avg_dep_delay,
       {_r2(f"avg(arr_delay) FILTER (WHERE {_num('arr_delay')})")} AS avg_arr_delay
FROM flight_records WHERE {_code('carrier')} AND flight_date IS NOT NULL
GROUP BY ALL
"""


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each route's mean arrival delay."""
    return delays.route_delay_trend(_flights(spark, data_dir))


ROUTE_DELAY_TREND_SQL = f"""
SELECT origin, dest, month, n_flights, avg_delay,
       lag(month) OVER w AS prev_month, lag(avg_delay) OVER w AS prev_avg_delay,
       {_r2('avg_delay - lag(avg_delay) OVER w')} AS change
FROM ({ROUTE_DELAY_BY_MONTH_SQL}) m
WINDOW w AS (PARTITION BY origin, dest ORDER BY month)
"""


def carrier_delay_on_same_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier beside what is usual on the routes it flies."""
    return delays.carrier_delay_on_same_routes(_flights(spark, data_dir))


CARRIER_DELAY_ON_SAME_ROUTES_SQL = f"""
SELECT carrier, count(*) AS n_flights, avg(arr_delay) AS avg_delay, avg(usual) AS expected_delay
FROM (SELECT carrier, arr_delay, avg(arr_delay) OVER (PARTITION BY origin, dest) AS usual
      FROM flight_records
      WHERE {_code('origin')} AND {_code('dest')} AND {_code('carrier')} AND {_num('arr_delay')}) t
GROUP BY carrier
"""


def clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight record once, with codes in one spelling and unusable values null."""
    return quality.clean_flights(_flights(spark, data_dir))


CLEAN_FLIGHT_TABLE_SQL = """
SELECT flight_date,
       CASE WHEN flight_date IS NOT NULL THEN isodow(flight_date)
            WHEN day_of_week BETWEEN 1 AND 7 THEN day_of_week END AS day_of_week,
       crs_dep_time, nullif(upper(trim(carrier)), '') AS carrier,
       CASE WHEN trim(flight_num) = '' THEN NULL WHEN ltrim(trim(flight_num), '0') = '' THEN '0'
            ELSE ltrim(trim(flight_num), '0') END AS flight_num,
       nullif(upper(trim(origin)), '') AS origin, nullif(upper(trim(dest)), '') AS dest,
       CASE WHEN NOT isnan(dep_delay) THEN dep_delay END AS dep_delay,
       CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS arr_delay, count(*) AS n_records
FROM flight_records GROUP BY ALL
"""
