"""Catalog and table I/O: layer databases, table writes, partition overwrites, drops.

Tables are Snappy Parquet. Layer databases (bronze, silver, gold) are catalog databases.
Tables written here are managed: the catalog owns their files and removes them with the
table. A table over files that were there before is external: dropping it leaves them.

A new version of a table is written beside the current one and checked, and only then takes
its name, so a failed load never touches what readers use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import path_exists

LAYER_COMMENTS = {
    "landing": "Flight data as delivered: raw CSV lines and the airline and airport lists.",
    "bronze": "Typed, checked copies of the delivered flight data.",
    "silver": "Daily, monthly and per-airport flight KPI tables.",
    "gold": "Denormalized flight table for analysis.",
}


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, name: str, comment: str | None = None) -> None:
    """Create a database if it is absent. Its folder is a new one: where a catalog forgets its
    tables with the session, their files may still fill the usual folder."""
    if spark.catalog.databaseExists(name):
        return
    text = (comment if comment is not None else LAYER_COMMENTS.get(name, "")).replace("'", "\\'")
    usual = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    folder = f"{usual}-{uuid.uuid4().hex[:8]}.db" if path_exists(spark, f"{usual}.db") else f"{usual}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(name)} COMMENT '{text}' LOCATION '{folder}'")


def qualified(database: str, table: str) -> str:
    return f"{_q(database)}.{_q(table)}"


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def register_parquet(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register an existing Parquet dataset as an external table (files are not owned:
    dropping the table leaves them)."""
    ensure_database(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} "
              f"USING parquet LOCATION '{path}'")


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop a table if it exists, with all files that were written for it. Files that an external
    table only reads stay."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")


class CheckError(RuntimeError):
    """A new version of a table failed its checks."""


class Layer:
    """New versions of a layer's tables, not visible yet."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database, self.staged = spark, database, {}
        self.suffix = uuid.uuid4().hex[:8]
        ensure_database(spark, database)

    def add(self, table: str, df: DataFrame, may_be_empty: bool = False, partition_by: list[str] | None = None) -> int:
        """Write a new version and check that it has rows and its columns; returns its rows."""
        staged = f"{table}__{self.suffix}"
        self.staged[table] = staged
        (df.write.format("parquet").option("compression", "snappy").partitionBy(*partition_by or [])
         .saveAsTable(qualified(self.database, staged)))
        written = self.spark.table(qualified(self.database, staged))
        if set(written.columns) != set(df.columns):
            raise CheckError(f"{self.database}.{table} has columns {written.columns}, not {df.columns}")
        rows = written.count()
        if not rows and not may_be_empty:
            raise CheckError(f"{self.database}.{table} has no rows")
        return rows

    def table(self, table: str) -> DataFrame:
        """A new version, for further checks."""
        return self.spark.table(qualified(self.database, self.staged[table]))

    def _rename(self, old: str, new: str) -> None:
        name = qualified(self.database, new)
        self.spark.sql(f"ALTER TABLE {qualified(self.database, old)} RENAME TO {name}")
        described = self.spark.sql(f"DESCRIBE EXTENDED {name}")
        if described.where("col_name = '# Partition Information'").isEmpty():
            return
        # Not every catalog moves the entries of partitions along with their files.
        folder = described.where("col_name = 'Location'").first().data_type
        for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            values = [part.split("=", 1) for part in row.partition.split("/")]
            spec = ", ".join(f"{_q(column)} = '{unquote(value)}'" for column, value in values)
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}/{row.partition}'")
        self.spark.catalog.refreshTable(name)

    def publish(self) -> None:
        """Give the new versions their names, then drop the earlier ones with their files."""
        replaced = []
        for table, staged in self.staged.items():
            earlier = f"{table}__{self.suffix}_earlier"
            if table_exists(self.spark, self.database, table):
                self._rename(table, earlier)
                replaced.append((table, earlier))
            try:
                self._rename(staged, table)
            except Exception:
                if (table, earlier) in replaced:
                    self._rename(earlier, table)
                raise
        for _, earlier in replaced:
            drop_table(self.spark, self.database, earlier)

    def discard(self) -> None:
        for staged in self.staged.values():
            drop_table(self.spark, self.database, staged)


@contextmanager
def new_versions(spark: SparkSession, database: str) -> Iterator[Layer]:
    """Replace several tables of a database together: all of them when the block ends, none if
    it fails."""
    layer = Layer(spark, database)
    try:
        yield layer
        layer.publish()
    except BaseException:
        layer.discard()
        raise


def write_table(df: DataFrame, database: str, table: str, mode: str = "overwrite") -> int:
    """Replace a table by a new version, or append to it; returns the table's rows. Appending
    creates an absent table and leaves the files of a present one as they are."""
    spark = df.sparkSession
    if mode == "append" and table_exists(spark, database, table):
        df.select(*spark.table(qualified(database, table)).columns).write.insertInto(qualified(database, table))
        return spark.table(qualified(database, table)).count()
    with new_versions(spark, database) as layer:
        return layer.add(table, df, may_be_empty=True)


def overwrite_partitions(df: DataFrame, database: str, table: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched. The table
    is created if it is absent."""
    spark, name = df.sparkSession, qualified(database, table)
    ensure_database(spark, database)
    # One task per partition value writes that partition's file(s), instead of every
    # task writing a small file into every partition.
    dealt = df.repartition(partition_col)
    if not table_exists(spark, database, table):
        dealt.write.format("parquet").option("compression", "snappy").partitionBy(partition_col).saveAsTable(name)
        return
    # A table, unlike a path, takes this mode from the session only.
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        dealt.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def list_catalog(spark: SparkSession, databases: list[str] | None = None) -> DataFrame:
    """One row per (database, table) registered, plus databases without tables.

    Catalog metadata is small; it is gathered through the catalog API.
    """
    rows = []
    names = databases or [d.name for d in spark.catalog.listDatabases()]
    for db in names:
        if not spark.catalog.databaseExists(db):
            continue
        info = spark.catalog.getDatabase(db)
        tabs = spark.catalog.listTables(db)
        if not tabs:
            rows.append((db, info.description, None, None))
        for t in tabs:
            rows.append((db, info.description, t.name, t.tableType))
    schema = "database string, description string, table_name string, table_type string"
    return spark.createDataFrame(rows, schema).orderBy("database", F.col("table_name").asc_nulls_first())
