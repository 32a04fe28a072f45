"""Join helpers: dimension lookups that broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

# A dimension is broadcast to every task only when its row count is at most this.
# Airline and airport lists hold hundreds of rows; a few million short rows still fit
# comfortably in executor memory. Above the bound the join is left to Spark's
# shuffle joins, where adaptive execution splits skewed fact partitions.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       rows: int | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The count is one cheap action over a small table (Parquet footers suffice for a
    plain scan), and it is a hard bound, unlike plan size estimates. Pass ``rows`` when
    the row count is already known or cheaper to get from a simpler plan.
    """
    n = dim.count() if rows is None else rows
    return F.broadcast(dim) if n <= max_rows else dim


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Left equi-join ``fact`` to ``dim`` on ``fact_key = dim_key`` and drop ``dim_key``.

    Exact string equality; NULL matches nothing; a key on k dimension rows yields k
    output rows.
    """
    d = broadcast_if_small(dim, max_rows, rows)
    return fact.join(d, fact[fact_key] == d[dim_key], "left").drop(d[dim_key])


def materialize_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Checkpoint a small derived table (an aggregate of the facts) once, then mark it
    for broadcast when its row count is within the bound.

    Without the checkpoint the size check and the join would each recompute the
    aggregate, scanning the facts twice.
    """
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint()
    return broadcast_if_small(saved, max_rows)
