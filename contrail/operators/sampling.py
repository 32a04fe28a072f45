"""Exact-size uniform sampling without replacement."""

from __future__ import annotations

import math
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_exact(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, N)`` rows, every subset of that size equally likely.

    Each row draws a uniform key; the sample is the n rows with the smallest keys.
    To avoid ordering the whole table, rows are first filtered to keys below a bound p
    chosen so that about n + 6 sqrt(n) rows pass; if fewer than n pass (probability
    below 1e-9) the bound is lifted and all rows are ranked. The same seed and input
    give the same rows.
    """
    seed = secrets.randbits(31) if seed is None else int(seed)
    keyed = df.withColumn("_u", F.rand(seed))
    total = df.count()
    if n >= total:
        return df
    p = min(1.0, (n + 6.0 * math.sqrt(n) + 10.0) / total)
    candidates = keyed.where(F.col("_u") < p)
    if p < 1.0 and candidates.count() < n:
        candidates = keyed
    return candidates.orderBy("_u").limit(n).drop("_u")


def preview(df: DataFrame, n: int, order_by: list[str] | None = None,
            last: bool = False) -> DataFrame:
    """Any n rows, or the first (or last) n rows of the result ordered by ``order_by``.

    Ordered previews run as a per-task top-n and a merge of at most n rows per task; the
    last n are taken as the first n of the reversed order and put back in order.
    """
    if not order_by:
        return df.limit(n)
    if not last:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    tail = df.orderBy(*[F.col(c).desc_nulls_first() for c in order_by]).limit(n)
    return tail.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
