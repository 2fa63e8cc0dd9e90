"""Canonical flight schema, line layouts and fixed vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed flight records, as loaded from the monthly archives.
FLIGHT_FIELDS = [
    ("flight_date", T.DateType()),
    ("day_of_week", T.IntegerType()),
    ("crs_dep_time", T.IntegerType()),
    ("carrier_alt", T.StringType()),
    ("carrier", T.StringType()),
    ("flight_num", T.StringType()),
    ("origin", T.StringType()),
    ("dest", T.StringType()),
    ("dep_delay", T.DoubleType()),
    ("arr_delay", T.DoubleType()),
]
FLIGHT_TYPES = dict(FLIGHT_FIELDS)

# Positional layouts of the headerless comma-separated message lines, by topic.
# Field i of a line (1-based) holds LAYOUTS[topic][i - 1].
LAYOUTS = {
    "routes": ["origin", "dest"],
    "legs": ["flight_date", "crs_dep_time", "carrier", "flight_num", "origin",
             "dest", "arr_delay"],
    "delays": ["flight_date", "day_of_week", "crs_dep_time", "carrier", "origin",
               "dest", "dep_delay", "arr_delay"],
    "extract": ["flight_date", "day_of_week", "crs_dep_time", "carrier_alt",
                "carrier", "origin", "dest", "dep_delay", "arr_delay"],
}

# Leg fields in the order the legs layout prints them.
LEG_FIELDS = LAYOUTS["legs"]

# Columns of a stored best leg; the first four are its key.
BEST_LEG_KEY = ["flight_date", "origin", "dest", "ampm"]
BEST_LEG_COLUMNS = BEST_LEG_KEY + ["crs_dep_time", "carrier", "flight_num", "arr_delay"]

# Header names of the monthly on-time CSV archives that the jobs read, and
# the flight column each one feeds.
ARCHIVE_HEADERS = {
    "FlightDate": "flight_date",
    "CRSDepTime": "crs_dep_time",
    "UniqueCarrier": "carrier",
    "FlightNum": "flight_num",
    "Origin": "origin",
    "Dest": "dest",
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
}

# Every column of the archives, in their usual order.
RAW_HEADERS = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate", "UniqueCarrier", "AirlineID",
    "Carrier", "TailNum", "FlightNum", "Origin", "OriginCityName", "OriginState", "Dest", "DestCityName",
    "DestState", "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled",
    "Diverted", "Distance",
]

# Archive headers printed, in this order, into a legs-layout message.
LEG_HEADERS = ["FlightDate", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin",
               "Dest", "ArrDelay"]

# Weekday names for day_of_week 1 (Monday) to 7 (Sunday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
             "Sunday"]

# Half-day labels: B for departures up to and including noon, A after noon.
BEFORE_NOON = "B"
AFTER_NOON = "A"
NOON = 1200

# The six mean-delay analyses: (name, grouping keys, measure).
MEAN_DELAY_ANALYSES = [
    ("carrier_arrival_delay", ["carrier"], "arr_delay"),
    ("weekday_arrival_delay", ["day_of_week"], "arr_delay"),
    ("origin_carrier_departure_delay", ["origin", "carrier"], "dep_delay"),
    ("route_departure_delay", ["origin", "dest"], "dep_delay"),
    ("route_arrival_delay", ["origin", "dest"], "arr_delay"),
    ("route_carrier_arrival_delay", ["origin", "dest", "carrier"], "arr_delay"),
]

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FLIGHT_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in FLIGHT_FIELDS]
    + [T.StructField("source", T.StringType()),
       T.StructField("ingested_at", T.TimestampType())])
