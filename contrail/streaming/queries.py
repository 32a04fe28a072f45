"""Runnable streaming queries: each streams a source table of ``root`` to completion
into a fresh folder under the shared checkpoint root and returns the final result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.schemas import FLIGHT_COLUMNS, FLIGHTS
from contrail.session import new_work_dir
from contrail.sources.tables import table_path
from contrail.streaming import jobs

DAILY_COLUMNS = ["year", "month", "day", "total_flights", "total_delayed", "total_cancelled",
                 "avg_departure_delay", "avg_arrival_delay"]
DEDUP_COLUMNS = ["year", "month", "day", "airline", "flight_number", "origin_airport",
                 "destination_airport", "scheduled_departure", "arrival_delay", "source_file",
                 "loaded_at"]
BRONZE_ROWS = T.StructType([T.StructField(n, t) for n, t in FLIGHT_COLUMNS] + [
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType())])
BRONZE_COLUMNS = ["file_name", "line_number", "year", "month", "day", "airline",
                  "flight_number", "origin_airport", "destination_airport", "departure_delay",
                  "arrival_delay", "cancelled"]


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return os.path.join(work, "sink"), os.path.join(work, "checkpoint")


def streaming_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs kept current by a stream over the landed flights."""
    sink, checkpoint = _dirs(spark, "streaming_daily_kpis")
    jobs.daily_kpis_stream(spark, table_path(root, "flights"), sink, checkpoint)
    return jobs.read_parquet_sink(spark, sink).select(*DAILY_COLUMNS)


def streaming_dedup_flights(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct flight record once, with its earliest landing."""
    sink, checkpoint = _dirs(spark, "streaming_dedup_flights")
    jobs.dedup_stream(spark, table_path(root, "flights"), sink, checkpoint)
    return jobs.read_bronze_sink(spark, sink, FLIGHTS).select(*DEDUP_COLUMNS)


def streaming_load_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per UTC day and kind of delivery."""
    sink, checkpoint = _dirs(spark, "streaming_load_monitor")
    jobs.load_monitor_stream(spark, table_path(root, "flights"), sink, checkpoint)
    return jobs.read_parquet_sink(spark, sink)


def bronze_incremental_restart(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of the delivered files, ingested as a restartable stream."""
    work = new_work_dir(spark, "bronze_incremental")
    flights_sink = os.path.join(work, "flights")
    jobs.bronze_stream(spark, table_path(root, "flight_files"), flights_sink,
                       os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"))
    return jobs.read_bronze_sink(spark, flights_sink, BRONZE_ROWS).select(*BRONZE_COLUMNS)
