"""Runnable approximate and sampling queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import sampling, sketches
from contrail.sources import tables

SAMPLE_COLUMNS = ["year", "month", "day", "airline", "flight_number", "origin_airport",
                  "destination_airport", "departure_delay", "arrival_delay", "cancelled",
                  "distance", "loaded_at"]


def approx_distinct_tails_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct aircraft per airline (exact for small counts)."""
    out = sketches.approx_distinct_by_group(tables.flights(spark, root), "airline",
                                            "tail_number")
    return out.withColumnRenamed("approx_count", "approx_tails")


def delay_quantiles_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per airline."""
    return sketches.approx_quantiles_by_group(tables.flights(spark, root), "airline",
                                              "arrival_delay", [0.5, 0.9, 0.99],
                                              ["p50", "p90", "p99"])


def taxi_out_median_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile taxi-out time per origin airport."""
    return sketches.approx_quantiles_by_group(tables.flights(spark, root), "origin_airport",
                                              "taxi_out", [0.5, 0.9], ["median", "p90"])


def heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least one percent of all flights."""
    return sketches.heavy_hitters(tables.flights(spark, root),
                                  ["origin_airport", "destination_airport"], 0.01)


def sample_flights(spark: SparkSession, root: str, n: int = 100_000,
                   seed: int | None = 42) -> DataFrame:
    """Exactly n flights drawn uniformly without replacement (100,000 for fitting)."""
    return sampling.sample_exact(tables.flights(spark, root).select(*SAMPLE_COLUMNS), n, seed)
