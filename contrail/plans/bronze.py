"""Bronze job: delivered CSV lines and dimension lists to checked, registered tables.

Writes ``bronze.flights`` (typed rows of accepted lines), ``bronze.flights_quarantine``
(rejected lines with the reason), ``bronze.airlines`` and ``bronze.airports``. A re-run
replaces the tables, so rows are never duplicated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import normalize_columns
from contrail.schemas import (
    AIRLINES, AIRPORTS, KPI_FLIGHT_COLUMNS, REQUIRED_COLUMNS, REQUIRED_FLIGHT_COLUMNS)
from contrail.session import checkpoint_root
from contrail.sources import catalog, delivered_csv, tables

log = logging.getLogger(__name__)

BRONZE_DATABASE = "bronze"


class IngestError(RuntimeError):
    pass


def check_headers(lines: DataFrame) -> None:
    """Fail when a delivered file's header lacks a required flight column."""
    report = delivered_csv.header_column_check(lines, REQUIRED_FLIGHT_COLUMNS, KPI_FLIGHT_COLUMNS)
    bad = report.where(F.size("missing_required") > 0).select("file_name", "missing_required")
    found = bad.collect()
    if found:
        raise IngestError(f"headers lack required columns: {[tuple(r) for r in found]}")


def check_dimension(name: str, df: DataFrame) -> None:
    """Required columns present, at least one row, no NULL ``iata_code``."""
    missing = [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]
    if missing:
        raise IngestError(f"{name} lacks required columns {missing}")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("iata_code").isNull()).alias("null_keys")).first()
    if row.n == 0:
        raise IngestError(f"{name} has no rows")
    if row.null_keys:
        raise IngestError(f"{name} has {row.null_keys} rows without iata_code")


def run_bronze(spark: SparkSession, lines: DataFrame, airlines: DataFrame,
               airports: DataFrame, database: str = BRONZE_DATABASE) -> dict[str, int]:
    """Ingest the delivered lines and the two lists; returns rows written per table. The new
    tables replace the earlier ones together, once all have passed their checks."""
    airlines, airports = normalize_columns(airlines), normalize_columns(airports)
    check_dimension("airlines", airlines)
    check_dimension("airports", airports)
    check_headers(lines)
    checkpoint_root(spark)
    parsed = delivered_csv.parse_lines(lines).checkpoint()  # parsed once for both tables
    with catalog.new_versions(spark, database) as layer:
        written = {
            "airlines": layer.add("airlines", airlines),
            "airports": layer.add("airports", airports),
            "flights": layer.add("flights", delivered_csv.accepted_rows(parsed)),
            "flights_quarantine": layer.add("flights_quarantine", delivered_csv.rejected_lines(parsed), may_be_empty=True),
        }
    log.info("bronze rows written: %s", written)
    return written


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the Bronze job over the tables in ``root``; return the Bronze flights table."""
    run_bronze(spark, tables.flight_files(spark, root), tables.airlines(spark, root),
               tables.airports(spark, root))
    return spark.table(catalog.qualified(BRONZE_DATABASE, "flights"))


def bronze_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that ingest rejects, with the reason."""
    return delivered_csv.rejected_lines(delivered_csv.parse_lines(tables.flight_files(spark, root)))


def header_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file, which needed columns its header lacks."""
    return delivered_csv.header_column_check(tables.flight_files(spark, root),
                                             REQUIRED_FLIGHT_COLUMNS, KPI_FLIGHT_COLUMNS)


LANDING_DATABASE = "landing"


def register_source_tables(spark: SparkSession, root: str,
                           database: str = LANDING_DATABASE) -> None:
    """Register the delivered source tables under ``root`` in the landing database as
    external tables (their files are only read, never owned)."""
    catalog.ensure_database(spark, database)
    for name in tables.SOURCE_TABLES:
        catalog.drop_table(spark, database, name)
        catalog.register_parquet(spark, database, name, tables.table_path(root, name))


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """Register the source tables, then list the layer databases and their tables."""
    register_source_tables(spark, root)
    layers = [BRONZE_DATABASE, "silver", "gold"]
    for layer in layers:
        catalog.ensure_database(spark, layer)
    return catalog.list_catalog(spark, [LANDING_DATABASE, *layers])


def run_bronze_from_files(spark: SparkSession, flights_path: str, airlines_path: str,
                          airports_path: str, database: str = BRONZE_DATABASE) -> dict[str, int]:
    """The Bronze job over delivered CSV files on storage: flight files (any column
    order per file) and the two lists. Fails when a path is missing."""
    lines = delivered_csv.read_delivered_files(spark, flights_path)
    airlines = delivered_csv.read_list_csv(spark, airlines_path, AIRLINES)
    airports = delivered_csv.read_list_csv(spark, airports_path, AIRPORTS)
    return run_bronze(spark, lines, airlines, airports, database)
