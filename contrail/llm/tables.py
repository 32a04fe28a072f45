"""Reading the text tables and saving intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.session import checkpoint_root, new_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name in the shared checkpoint folder."""
    checkpoint_root(spark)
    return new_work_dir(spark, purpose)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor. A written table keeps
    its columns apart, so a later step reads only those that it needs.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
