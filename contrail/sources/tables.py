"""Reading the source tables from a folder of Parquet datasets.

Each table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of part
files). Reads are lazy: Catalyst prunes the columns a query uses and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("flights", "airlines", "airports", "flight_files")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path or glob finds anything, in whatever store it names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found))


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; fail clearly when it is absent.

    ``columns`` selects and orders columns (and fails when one is missing).
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def airlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airlines")


def airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airports")


def flight_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_files")


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Read a Parquet dataset as a file stream.

    ``path`` is a folder that receives new Parquet files (or partition folders), or a
    single Parquet file, which is then streamed from its folder through a file-name
    filter. Files are taken oldest first; ``max_files_per_trigger`` bounds a batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
