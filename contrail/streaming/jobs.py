"""Structured Streaming jobs over landing flight data.

Every job takes a source folder, a sink folder and a checkpoint folder from the caller.
The checkpoint holds the source offsets and the aggregation state, so a stopped job
restarts where it left off. Sinks are written by ``foreachBatch`` in a way that a
replayed micro-batch cannot double-count:

* aggregate tables (daily KPIs, the load monitor) are small (one row per day or per
  day and kind) and are rewritten whole from the complete state at every trigger;
* appended rows (Bronze ingest, de-duplicated flights) go to a folder named after the
  micro-batch id, which a replay of the same batch simply overwrites.

No watermark is set: late rows must update the days they belong to, and the state of
the aggregations grows with the number of days, not with the number of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from contrail.functions.expressions import flight_date
from contrail.operators import kpis
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_FILES, FLIGHT_NAMES, FLIGHTS
from contrail.sources import delivered_csv, tables


SEEN = "record_key string, batch long"


def _run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return q


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return write


def _append_by_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "snappy") \
            .parquet(os.path.join(path, f"batch={batch_id}"))
    return write


# Daily KPIs ------------------------------------------------------------------------

def daily_kpis_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the daily KPI table at ``sink`` current as flight rows land in ``source``."""
    rows = tables.read_stream(spark, source, FLIGHTS, max_files_per_trigger)
    rows = rows.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                      & F.col("day").isNotNull())
    state = rows.groupBy("year", "month", "day").agg(
        *kpis.partial_counts(),
        kpis.sum_not_cancelled("departure_delay").alias("s_dep"),
        kpis.sum_not_cancelled("arrival_delay").alias("s_arr"))
    daily = kpis.finalize_daily(state)
    builder = daily.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _run(builder, checkpoint, available_now)


def read_parquet_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


# De-duplicated flights --------------------------------------------------------------

def record_key() -> Column:
    """A hash of all 31 flight columns; NULL, NaN and text are told apart, and the two zeros
    are one value."""
    values = [F.col(n) + F.lit(0.0) if isinstance(t, DoubleType) else F.col(n)
              for n, t in FLIGHT_COLUMNS]
    named = [v.alias(n) for v, n in zip(values, FLIGHT_NAMES)]
    return F.sha2(F.to_json(F.struct(*named), {"ignoreNullFields": "false"}), 256)


def dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Pass each distinct 31-column flight record on once, when it first arrives.

    Of copies that arrive together, the one that landed first is passed on (the smallest file
    on ties). The sink keeps a hash of each record, and those of earlier batches tell which
    records are new. So restarts forget nothing, and no state is held in memory.
    """
    rows = tables.read_stream(spark, source, FLIGHTS, max_files_per_trigger)
    write = _append_by_batch(sink)

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy(*FLIGHT_NAMES).agg(
            F.min(F.struct("loaded_at", "source_file")).alias("first"))
        seen = read_bronze_sink(spark, sink, SEEN).where(F.col("batch") < batch_id)
        write(firsts.select(*FLIGHT_NAMES, "first.source_file", "first.loaded_at",
                            record_key().alias("record_key"))
              .join(seen, "record_key", "left_anti"), batch_id)

    return _run(rows.writeStream.foreachBatch(pass_on), checkpoint, available_now)


# Load monitor -----------------------------------------------------------------------

def delivery_kind(source_file: str = "source_file"):
    return (F.when(F.col(source_file).endswith("_fix.csv"), "fix")
            .when(F.col(source_file).endswith("_late.csv"), "late").otherwise("regular"))


def load_monitor_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Rows landed per UTC day and kind of delivery, files seen and the oldest flight
    date among them."""
    rows = tables.read_stream(spark, source, FLIGHTS, max_files_per_trigger)
    g = rows.groupBy(F.window("loaded_at", "1 day"), delivery_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("source_file")).cast("long").alias("files"),
        F.min(flight_date()).alias("oldest_flight_date"))
    out = g.select(F.col("window.start").alias("window_start"), "kind", "rows", "files",
                   "oldest_flight_date")
    builder = out.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _run(builder, checkpoint, available_now)


# Incremental Bronze ingest ----------------------------------------------------------

def bronze_stream(spark: SparkSession, source: str, flights_sink: str, quarantine_sink: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Ingest delivered files as they land, each exactly once.

    Every landed Parquet file holds the complete lines of delivered CSV files (one
    file may hold several). Accepted rows are appended to ``flights_sink`` and rejected
    lines to ``quarantine_sink``, both under the micro-batch id, so a batch replayed
    after a crash overwrites its own output. Progress lives in the checkpoint; a file
    already processed is never read again.
    """
    lines = tables.read_stream(spark, source, FLIGHT_FILES, max_files_per_trigger)
    flights_out, quarantine_out = _append_by_batch(flights_sink), _append_by_batch(quarantine_sink)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parsed = delivered_csv.parse_lines(batch)
            flights_out(delivered_csv.accepted_rows(parsed), batch_id)
            quarantine_out(delivered_csv.rejected_lines(parsed), batch_id)
        finally:
            batch.unpersist()

    builder = lines.writeStream.foreachBatch(ingest)
    return _run(builder, checkpoint, available_now)


def read_bronze_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All appended batches; empty (with ``schema``) before the first batch. A column
    ``batch`` in the schema holds the batch's number."""
    batches = sink.rstrip("/") + "/batch=*"
    if not tables.path_exists(spark, batches):
        return spark.createDataFrame([], schema)
    names = StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names
    return spark.read.option("basePath", sink).schema(schema).parquet(batches).select(*names)
