"""Gold job: build the denormalized flights table from the source tables.

Steps: make sure the sources are registered, write the result of the join query as a new
version, check its rows and that the looked-up names are populated, and only then replace the
earlier Gold table, whose files go with it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import gold as gold_ops
from contrail.sources import catalog, tables

log = logging.getLogger(__name__)

GOLD_DATABASE, GOLD_TABLE = "gold", "gold_flights"


class MissingSourceError(RuntimeError):
    pass


class GoldCheckError(RuntimeError):
    pass


def register_sources(spark: SparkSession, root: str,
                     names: tuple[str, ...] = ("flights", "airlines", "airports")) -> None:
    """Register the source tables under ``root`` as session views of the same names."""
    for name in names:
        tables.read_table(spark, root, name).createOrReplaceTempView(name)


def check_sources(spark: SparkSession, names: tuple[str, ...]) -> None:
    """Fail unless every source table is registered."""
    missing = [n for n in names if not spark.catalog.tableExists(n)]
    if missing:
        raise MissingSourceError(f"source tables not registered: {missing}")


def run_gold(spark: SparkSession, database: str = GOLD_DATABASE,
             table: str = GOLD_TABLE, source_database: str | None = None) -> dict:
    """Build the Gold table from the registered ``flights``, ``airlines`` and ``airports``
    tables, of ``source_database`` if given (such as ``bronze``) or else of the session;
    returns the control totals."""
    names = ("flights", "airlines", "airports")
    sources = tuple(f"{source_database}.{n}" if source_database else n for n in names)
    check_sources(spark, sources)
    gold = gold_ops.gold_flights(*[spark.table(s) for s in sources])
    with catalog.new_versions(spark, database) as layer:
        rows = layer.add(table, gold)
        named = layer.table(table).agg(*[F.count(c).alias(c) for c in gold_ops.NAME_COLUMNS]).first()
        empty = [c for c in gold_ops.NAME_COLUMNS if not named[c]]
        if empty:
            raise GoldCheckError(f"looked-up name columns hold no value: {empty}")
    totals = {"table_name": f"{database}.{table}", "rows_written": rows,
              "columns_written": len(gold.columns)}
    log.info("gold control totals: %s", totals)
    return totals


def gold_flights(spark: SparkSession, root: str) -> DataFrame:
    """Run the Gold job over the tables in ``root`` and return the written table."""
    register_sources(spark, root)
    run_gold(spark)
    return spark.table(catalog.qualified(GOLD_DATABASE, GOLD_TABLE))
