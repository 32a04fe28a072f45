"""Current flights: later corrections replace earlier versions, copies collapse.

A flight's identity is (year, month, day, airline, flight_number, origin_airport,
scheduled_departure), NULL equal to NULL. For each identity the rows with the greatest
``loaded_at`` are kept, one copy of each distinct row. The rule is a function of the set
of rows, so merging batches in any order or merging one twice gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.session import checkpoint_root
from contrail.sources.tables import path_exists

IDENTITY = ["year", "month", "day", "airline", "flight_number", "origin_airport",
            "scheduled_departure"]
PARTITIONS = ["year", "month"]


def current_versions(flights: DataFrame, identity: list[str] = IDENTITY) -> DataFrame:
    """Latest version(s) of every flight, exact copies collapsed.

    The latest landing time per identity is a grouped maximum (combined per task before
    the shuffle); rows are kept by a null-safe semi-join on (identity, loaded_at), which
    adaptive execution splits when one identity is hot; exact copies then collapse in a
    de-duplication that also combines per task first.
    """
    cols = flights.columns
    latest = (flights.groupBy(*identity).agg(F.max("loaded_at").alias("_latest"))
              .withColumnsRenamed({c: f"_k_{c}" for c in identity}))
    cond = _identity_match(flights, latest, identity, right_prefix="_k_") & \
        flights["loaded_at"].eqNullSafe(latest["_latest"])
    kept = flights.join(latest, cond, "left_semi")
    return kept.dropDuplicates().select(*cols)


def narrowed(flights: DataFrame, columns: list[str], identity: list[str] = IDENTITY) -> DataFrame:
    """``columns`` of every row, with what :func:`current_versions` needs and a 128-bit hash of all else.

    Rows that differ in any column still differ, so the same rows are current as among the whole
    ones, but far less data is shuffled to find them.
    """
    kept = [c for c in flights.columns if c in {*columns, *identity, "loaded_at"}]
    rest = [F.col(c) for c in flights.columns if c not in kept]
    # A hash passes over NULLs, so it also takes which values are missing.
    values = [*rest, *[c.isNull() for c in rest]]
    return flights.select(*kept, F.xxhash64(*values).alias("rest_a"), F.xxhash64(*values[::-1]).alias("rest_b"))


def _identity_match(left: DataFrame, right: DataFrame, identity: list[str],
                    right_prefix: str = "") -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[right_prefix + c]) for c in identity])


def merge_batch(current: DataFrame, batch: DataFrame,
                identity: list[str] = IDENTITY) -> DataFrame:
    """The current versions after a batch. ``current`` holds current versions only, so versions
    are compared just for the flights in the batch; all others pass through as they are."""
    corrected = batch.select(*[F.col(c).alias(f"_k_{c}") for c in identity]).distinct()
    match = _identity_match(current, corrected, identity, right_prefix="_k_")
    return (current.join(corrected, match, "left_anti")
            .unionByName(current_versions(current.join(corrected, match, "left_semi").unionByName(batch), identity)))


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current-flights table at ``path``; empty before the first merge."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def merge_into_table(batch: DataFrame, path: str) -> None:
    """Merge a batch into the current-flights table at ``path``, one partition per month.

    A flight's month is part of its identity, so only the months in the batch are read and
    rewritten. Their list has one entry per calendar month.
    """
    spark = batch.sparkSession
    if path_exists(spark, path):
        months = batch.select(*PARTITIONS).distinct().collect()
        if not months:
            return
        touched = reduce(lambda a, b: a | b, [
            F.col("year").eqNullSafe(F.lit(m.year)) & F.col("month").eqNullSafe(F.lit(m.month))
            for m in months])
        checkpoint_root(spark)
        # Checkpointed, since the write replaces the files that the merge reads.
        merged = merge_batch(read_current(spark, path, batch.schema).where(touched), batch).checkpoint()
    else:
        merged = current_versions(batch)
    (merged.hint("rebalance", *[F.col(c) for c in PARTITIONS])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy(*PARTITIONS).parquet(path))
