"""Runnable data-quality queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import quality
from contrail.sources import tables


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.flights(spark, root), tables.airlines(spark, root),
            tables.airports(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The load-gating report over flights, airlines and airports."""
    return quality.quality_report(*_sources(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Flight codes without an airline or airport record."""
    return quality.foreign_key_violations(*_sources(spark, root))


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated dimension keys."""
    return quality.duplicate_dimension_keys(tables.airlines(spark, root),
                                            tables.airports(spark, root))


def column_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values too long or out of small-integer range for the relational schema."""
    return quality.column_bound_violations(*_sources(spark, root))


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Flights with stored NaN turned into NULL, in the columns that can hold NaN."""
    f = tables.flights(spark, root).select(
        "year", "month", "day", "airline", "flight_number", "source_file", "loaded_at",
        *quality.NAN_COLUMNS)
    return quality.nan_to_null_columns(f, quality.NAN_COLUMNS)
