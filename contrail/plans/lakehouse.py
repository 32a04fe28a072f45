"""The whole chain from delivered files to the Gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import bronze, gold, silver
from contrail.sources import catalog, tables

#: The column whose sum gives the flights that a table accounts for; None counts its rows.
FLIGHTS_IN = {"flights": None, "flights_daily": "total_flights", "flights_monthly": "total_flights",
              "flights_by_airport": "total_departures", "gold_flights": None}


def run_lakehouse(spark: SparkSession, lines: DataFrame, airlines: DataFrame, airports: DataFrame,
                  databases: tuple[str, str, str] = ("bronze", "silver", "gold")) -> DataFrame:
    """Fill Bronze, then build Silver and Gold from the registered Bronze tables; returns one
    row for each table with its size. A failed check ends the job and leaves the tables of its
    layer, and of those after it, as they were."""
    first, second, third = databases
    bronze.run_bronze(spark, lines, airlines, airports, first)
    silver.run_silver(spark, spark.table(catalog.qualified(first, "flights")), second, whole=True)
    gold.run_gold(spark, third, source_database=first)
    rows = []
    for layer, database, names in (("bronze", first, ["flights", "airlines", "airports"]),
                                   ("silver", second, list(silver.OUTPUT_COLUMNS)), ("gold", third, ["gold_flights"])):
        for name in names:
            table = spark.table(catalog.qualified(database, name))
            column = FLIGHTS_IN.get(name)
            n, flights = table.agg(F.count(F.lit(1)), F.sum(column) if column else F.count(F.lit(1))).first()
            rows.append((layer, name, n, len(table.columns), flights if name in FLIGHTS_IN else None))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written long, columns_written int, flights long")


def lakehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build all three layers from the delivered files in ``root``."""
    return run_lakehouse(spark, tables.flight_files(spark, root), tables.airlines(spark, root), tables.airports(spark, root))
