"""Declared schemas of the source tables and of the derived tables.

All names are lower case. Airport codes are strings everywhere (some deliveries use
numeric airport ids, which must not turn into numbers).
"""

from __future__ import annotations

from pyspark.sql import types as T

INT, LONG, DOUBLE, STRING = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()

AIRLINES = T.StructType([
    T.StructField("iata_code", STRING),
    T.StructField("airline", STRING),
])

AIRPORTS = T.StructType([
    T.StructField("iata_code", STRING),
    T.StructField("airport", STRING),
    T.StructField("city", STRING),
    T.StructField("state", STRING),
    T.StructField("country", STRING),
    T.StructField("latitude", DOUBLE),
    T.StructField("longitude", DOUBLE),
])

# The 31 columns of a delivered flight record, in declared order.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", INT), ("month", INT), ("day", INT), ("day_of_week", INT),
    ("airline", STRING), ("flight_number", INT), ("tail_number", STRING),
    ("origin_airport", STRING), ("destination_airport", STRING),
    ("scheduled_departure", INT), ("departure_time", DOUBLE), ("departure_delay", DOUBLE),
    ("taxi_out", DOUBLE), ("wheels_off", DOUBLE), ("scheduled_time", DOUBLE),
    ("elapsed_time", DOUBLE), ("air_time", DOUBLE), ("distance", DOUBLE),
    ("wheels_on", DOUBLE), ("taxi_in", DOUBLE), ("scheduled_arrival", INT),
    ("arrival_time", DOUBLE), ("arrival_delay", DOUBLE), ("diverted", INT),
    ("cancelled", INT), ("cancellation_reason", STRING),
    ("air_system_delay", DOUBLE), ("security_delay", DOUBLE), ("airline_delay", DOUBLE),
    ("late_aircraft_delay", DOUBLE), ("weather_delay", DOUBLE),
]
FLIGHT_NAMES = [name for name, _ in FLIGHT_COLUMNS]

FLIGHT_RECORD = T.StructType([T.StructField(n, t) for n, t in FLIGHT_COLUMNS])

# The landed flights table adds where and when each row arrived.
FLIGHTS = T.StructType(FLIGHT_RECORD.fields + [
    T.StructField("source_file", STRING),
    T.StructField("loaded_at", T.TimestampType()),
])

# Raw delivered files, one row per text line.
FLIGHT_FILES = T.StructType([
    T.StructField("file_name", STRING),
    T.StructField("line_number", LONG),
    T.StructField("line", STRING),
])

# The five delay causes; they add up to the arrival delay on attributed rows.
CAUSE_COLUMNS = ["air_system_delay", "security_delay", "airline_delay",
                 "late_aircraft_delay", "weather_delay"]

# Columns a flights input must carry for ingest, and for the KPI layer.
REQUIRED_FLIGHT_COLUMNS = ["airline", "origin_airport", "destination_airport", "flight_number"]
KPI_FLIGHT_COLUMNS = ["year", "month", "day", "airline", "flight_number", "origin_airport",
                      "destination_airport", "departure_delay", "arrival_delay", "cancelled",
                      "air_system_delay", "security_delay", "airline_delay",
                      "late_aircraft_delay", "weather_delay"]

# Required columns and non-NULL keys of the dimension lists.
REQUIRED_COLUMNS = {
    "flights": REQUIRED_FLIGHT_COLUMNS,
    "airlines": ["iata_code", "airline"],
    "airports": ["iata_code", "airport", "city", "state"],
}

# Length limits (characters) of the typed relational schema.
LENGTH_LIMITS: list[tuple[str, str, int]] = [
    ("airlines", "iata_code", 2), ("airlines", "airline", 100),
    ("airports", "iata_code", 5), ("airports", "airport", 200), ("airports", "city", 100),
    ("airports", "state", 2), ("airports", "country", 50),
    ("flights", "airline", 2), ("flights", "tail_number", 10),
    ("flights", "origin_airport", 5), ("flights", "destination_airport", 5),
]

# Flight columns stored as small integers in the relational schema.
SMALL_INT_COLUMNS = ["year", "month", "day", "day_of_week", "diverted", "cancelled"]
SMALL_INT_MIN, SMALL_INT_MAX = -32768, 32767


def flight_type(name: str) -> T.DataType:
    return dict(FLIGHT_COLUMNS)[name]
