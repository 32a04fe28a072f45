"""How late and corrected rows changed a month's figures after their first publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import at_most
from contrail.operators.upsert import IDENTITY
from contrail.schemas import FLIGHT_NAMES
from contrail.session import checkpoint_root

PUBLISHED_AFTER_DAYS = 30
MONTH = ["year", "month"]


def _fingerprint(names: list[str]) -> Column:
    """128 bits of a row; NULLs, which the hash leaves out, count by their places."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in names])
    return F.struct(F.xxhash64(nulls, *names).alias("a"), F.xxhash64(*reversed(names), nulls).alias("b"))


def kpi_restatement(flights: DataFrame, days: int = PUBLISHED_AFTER_DAYS) -> DataFrame:
    """Per month, its flights and on-time share as published ``days`` days after its end
    (``_first``) and now (``_final``), and ``changed_flights``, the flights whose rows differ.

    Each version holds the latest rows of every flight up to its date. Rows are compared by
    fingerprints, so nothing is gathered by flight, and exact copies change nothing.
    """
    checkpoint_root(flights.sparkSession)
    after = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    published = (F.unix_date(after) + days).cast("long") * 86_400_000_000
    rows = (flights.select(*IDENTITY, F.unix_micros("loaded_at").alias("landed"),
                           _fingerprint([*FLIGHT_NAMES, "source_file"]).alias("row"), _fingerprint(FLIGHT_NAMES).alias("flight"),
                           F.coalesce((F.col("cancelled") == 0) & (F.col("diverted") == 0), F.lit(False)).alias("flown"),
                           at_most("arrival_delay", 15).alias("punctual"))
            .distinct().withColumn("early", F.col("landed") <= published).checkpoint())
    latest = rows.groupBy(*IDENTITY).agg(F.max("landed").alias("last"), F.max(F.when(F.col("early"), F.col("landed"))).alias("before"))
    named = latest.withColumnsRenamed({c: f"_{c}" for c in IDENTITY})
    same = F.lit(True)
    for c in IDENTITY:
        same &= rows[c].eqNullSafe(named[f"_{c}"])
    kept = (rows.join(named, same)
            .select(*IDENTITY, "flight", "flown", "punctual", F.col("landed").eqNullSafe(F.col("last")).alias("final"),
                    F.coalesce(F.col("landed") == F.col("before"), F.lit(False)).alias("first")))
    share = lambda version: (F.count_if(F.col(version) & F.col("flown") & F.col("punctual"))
                             / F.nullif(F.count_if(F.col(version) & F.col("flown")), F.lit(0)))
    months = kept.groupBy(*MONTH).agg(
        F.count_if("first").alias("flights_first"), F.count_if("final").alias("flights_final"),
        share("first").alias("on_time_first"), share("final").alias("on_time_final"))
    changed = (kept.groupBy(*IDENTITY, "flight").agg(F.max("first").alias("first"), F.max("final").alias("final"))
               .where("first != final").select(*IDENTITY).distinct()
               .groupBy(*MONTH).agg(F.count(F.lit(1)).alias("changed_flights")))
    return months.join(changed, MONTH, "left").withColumn("changed_flights", F.coalesce("changed_flights", F.lit(0)))
