"""Appending delivered files to the Bronze flights table, each content once.

The table ``deliveries`` remembers every file that was dealt with and the fingerprint of its
content. Rows are appended as a partition for each run, and the ledger is written last. A run
that stopped in between is done again and replaces its own partition, so nothing counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root
from contrail.sources import catalog, delivered_csv, tables

LEDGER_COLUMNS = ["file_name", "status", "repeats", "rows_appended", "bronze_rows"]
LINES_AT_ONCE = 100_000
CONTENT = ["lines", "a", "b"]


def fingerprints(lines: DataFrame) -> DataFrame:
    """The content of every file as ``file_name``, ``lines``, ``a`` and ``b``: the same for files
    whose lines agree in order, but for a leading byte-order mark, carriage returns at line ends
    and empty lines. Large files are numbered in parts, so one file spreads over many tasks."""
    bare = delivered_csv.strip_cr(F.when(F.col("line_number") == 1, delivered_csv.strip_bom(F.col("line"))).otherwise(F.col("line")))
    own = lines.select("file_name", "line_number", bare.alias("text"), F.expr(f"line_number div {LINES_AT_ONCE}").alias("part"))
    filled = F.when(F.col("text") != "", 1).otherwise(0)
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (own.groupBy("file_name", "part").agg(F.sum(filled).alias("n"))
             .select("file_name", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("file_name", "part").orderBy("line_number")
    placed = own.withColumn("place", F.sum(filled).over(within)).join(parts, ["file_name", "part"])
    place = F.col("place") + F.col("before")
    total = lambda value: F.coalesce(F.sum(F.when(F.col("text") != "", value.cast("decimal(38, 0)"))), F.lit(0))
    return placed.groupBy("file_name").agg(F.sum(filled).alias("lines"), total(F.xxhash64(place, "text")).alias("a"),
                                           total(F.xxhash64("text", place)).alias("b"))


def append_deliveries(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Append the files in ``lines`` that the ledger doesn't know, in order of their names, to
    ``flights`` and ``flights_quarantine``; returns the whole ledger. A file with the content of
    an earlier one is a repeat and appends nothing."""
    catalog.ensure_database(spark, database)
    checkpoint_root(spark)
    name = catalog.qualified(database, "deliveries")
    known = spark.table(name) if catalog.table_exists(spark, database, "deliveries") else None
    new = lines if known is None else lines.join(known.select("file_name"), "file_name", "left_anti")
    files = fingerprints(new).checkpoint()
    if files.isEmpty():
        return (known if known is not None else spark.createDataFrame(
            [], "file_name string, status string, repeats string, rows_appended long, bronze_rows long")).select(*LEDGER_COLUMNS)
    last = known.agg(F.max("batch").alias("batch"), F.max("bronze_rows").alias("rows")).first() if known is not None else None
    batch, before = (last.batch + 1, last.rows) if last else (1, 0)
    firsts = files.groupBy(*CONTENT).agg(F.min("file_name").alias("first"))
    if known is not None:
        held = known.where("status = 'appended'").select(*CONTENT, F.col("file_name").alias("held"))
        firsts = firsts.join(held, CONTENT, "left").withColumn("first", F.coalesce("held", "first")).drop("held")
    dealt = files.join(firsts, CONTENT).checkpoint()
    fresh = new.join(dealt.where("file_name = first").select("file_name"), "file_name", "left_semi")
    parsed = delivered_csv.parse_lines(fresh).checkpoint()
    for table, rows in (("flights", delivered_csv.accepted_rows(parsed)), ("flights_quarantine", delivered_csv.rejected_lines(parsed))):
        catalog.overwrite_partitions(rows.withColumn("batch", F.lit(batch)), database, table, "batch")
    counts = parsed.where("reason IS NULL").groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    repeat = F.col("file_name") != F.col("first")
    arrived = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)  # one row for each file
    ledger = (dealt.join(counts, "file_name", "left")
              .select("file_name", F.when(repeat, "repeat").otherwise("appended").alias("status"),
                      F.when(repeat, F.col("first")).alias("repeats"), F.coalesce("n", F.lit(0)).alias("rows_appended"), *CONTENT)
              .withColumns({"bronze_rows": F.sum("rows_appended").over(arrived) + before, "batch": F.lit(batch)}))
    catalog.overwrite_partitions(ledger, database, "deliveries", "batch")
    return spark.table(name).select(*LEDGER_COLUMNS)


def append_deliveries_once(spark: SparkSession, root: str) -> DataFrame:
    """Append all delivered files to a new Bronze table and tell what became of each."""
    return append_deliveries(spark, tables.flight_files(spark, root), f"bronze_{uuid.uuid4().hex[:8]}")
