"""Row and column cleaning: names, types, missing values and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.expressions import nan_to_null
from contrail.operators.joins import broadcast_if_small
from contrail.session import checkpoint_root


def normalize_columns(df: DataFrame, case: str = "lower") -> DataFrame:
    """Fold every column name to lower (or upper) case."""
    fold = str.lower if case == "lower" else str.upper
    return df.toDF(*[fold(c) for c in df.columns])


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast columns to double; values that are not numbers become NULL, and so does NaN."""
    return df.select(*[nan_to_null(F.col(c).try_cast("double")).alias(c) if c in columns
                       else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL (or NaN) in any of the columns (default: all)."""
    return df.na.drop(how="any", subset=columns)


def fill_missing(df: DataFrame, columns: list[str], value: float = 0) -> DataFrame:
    """Replace NULL in the given measure columns by ``value``."""
    return df.na.fill(value, subset=columns)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name (case-insensitively) to the declared types.

    Missing columns become typed NULLs; integer targets are cast through double so that
    integral decimals such as ``2.0`` survive.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            d = F.col(src).try_cast("double")
            cols.append(F.when(d == F.floor(d), d).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def add_surrogate_key(df: DataFrame, order_by: list[str], name: str = "id",
                      start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the total order of ``order_by``.

    No global window: rows are range-partitioned and sorted by the order columns, each
    row gets its position inside its partition, and a tiny table of per-partition row
    counts (one row per partition, broadcast) supplies the offsets. The numbering is
    deterministic for a given input, so a recomputed partition gets the same keys.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    ordered = ordered.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Range bounds come from a sample, which another evaluation would draw anew: count and
    # number the same saved rows.
    checkpoint_root(spark)
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    keyed = ordered.join(broadcast_if_small(offsets), "_pid")
    return keyed.withColumn(name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long")) \
        .drop("_pid", "_mid", "_pos", "_off")


def running_offsets(df: DataFrame, order_by: list[str], weight: str,
                    name: str = "offset", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before each row in the total
    order of ``order_by`` (ties broken by the order columns only, so keep them unique).

    Meant for small summary tables (one row per file or per group). The rows are
    range-partitioned by the order; each partition computes its own running sums and a
    broadcast table of partition totals supplies the starting offsets, so no single
    task sees the whole table.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order_by)
              .withColumn("_ro_pid", F.spark_partition_id()))
    checkpoint_root(spark)
    ranged = ranged.checkpoint()
    within = Window.partitionBy("_ro_pid").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_ro_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    totals = ranged.groupBy("_ro_pid").agg(F.sum(weight).alias("_ro_total"))
    before = Window.orderBy("_ro_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_ro_pid", F.coalesce(F.sum("_ro_total").over(before), F.lit(0))
                           .alias("_ro_start"))
    out = ranged.join(broadcast_if_small(starts), "_ro_pid")
    return out.withColumn(name, (F.col("_ro_start") + F.col("_ro_local")).cast("long")) \
        .drop("_ro_pid", "_ro_local", "_ro_start")


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate same-schema batches by column name, keeping duplicates."""
    if not batches:
        raise ValueError("no batches to combine")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
