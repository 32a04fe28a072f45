"""Approximate aggregates that stay cheap over the whole history.

All of them are mergeable sketches that Spark combines per task before the shuffle, so
a carrier or airport holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import nan_to_null
from contrail.operators.joins import broadcast_if_small
from contrail.session import checkpoint_root

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_group(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                             exact_below: int = 1_000) -> DataFrame:
    """Distinct non-NULL ``value`` per non-NULL ``group``: a HyperLogLog++ estimate
    (relative standard deviation ``rsd``), replaced by the exact count for groups whose
    estimate is below ``exact_below``. The exact pass only touches those small groups,
    whose distinct pairs are few by construction."""
    f = df.where(F.col(group).isNotNull()).select(group, value)
    est = f.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_approx"))
    checkpoint_root(df.sparkSession)
    est = est.checkpoint()
    small = broadcast_if_small(est.where(F.col("_approx") < exact_below).select(group))
    exact = (f.where(F.col(value).isNotNull()).join(small, group, "left_semi").distinct()
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, group, "left")
    return out.select(group, F.coalesce("_exact", "_approx").cast("long").alias("approx_count"))


def approx_quantiles_by_group(df: DataFrame, group: str, value: str,
                              probabilities: list[float], names: list[str],
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles (values taken from the data) of the
    non-NULL, non-NaN ``value`` per non-NULL ``group``; empty groups are left out."""
    v = nan_to_null(value)
    f = df.where(F.col(group).isNotNull() & v.isNotNull()).select(group, v.alias("_v"))
    g = f.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", probabilities, accuracy).alias("_q"))
    return g.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, keys: list[str], min_share: float = 0.01) -> DataFrame:
    """Key combinations carrying at least ``min_share`` of all rows, with their counts.

    One aggregation with map-side combining gives exact counts per combination, which
    are checkpointed (far fewer rows than the facts); the total is a one-row aggregate
    of them joined back by broadcast.
    """
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("approx_flights")).checkpoint()
    total = counts.agg(F.sum("approx_flights").alias("_total")).withColumn("_k", F.lit(1))
    j = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.where(F.col("approx_flights") >= F.lit(min_share) * F.col("_total")) \
        .select(*keys, "approx_flights")
