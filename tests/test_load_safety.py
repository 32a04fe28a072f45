"""Loads keep good tables when a check fails, number rows without gaps and take only numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.cleaning import add_surrogate_key
from contrail.plans import bronze, silver
from contrail.schemas import FLIGHTS
from contrail.sources import catalog, delivered_csv, tables
from contrail.streaming import jobs


def test_keys_are_dense_and_ordered_on_many_rows(spark):
    rows = spark.range(0, 400_000, 1, 16).select(
        F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 200).alias("payload"))
    keyed = add_surrogate_key(rows, ["v"], partitions=24)
    found = keyed.agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(found) == (400_000, 1, 400_000)
    low = keyed.where("id <= 1000").orderBy("id").select("v").collect()
    assert low == rows.select("v").orderBy("v").limit(1000).collect()


@pytest.mark.parametrize("value, good", [("12", True), ("-3.0", True), ("10F", False), ("1d", False),
                                         ("0x1p3", False), ("NAN", False)])
def test_only_plain_numbers_are_accepted(spark, value, good):
    names = [f.name for f in FLIGHTS.fields][:31]
    fields = {**dict.fromkeys(names, ""), "year": "2015", "month": "1", "day": "2", "departure_delay": value}
    # Made-up delivery for this test.
    lines = spark.createDataFrame([("a.csv", 1, ",".join(names).upper()), ("a.csv", 2, ",".join(fields.values()))],
                                  "file_name string, line_number long, line string")
    parsed = delivered_csv.parse_lines(lines)
    assert delivered_csv.accepted_rows(parsed).count() == int(good)


def test_failed_silver_run_keeps_the_tables(spark, data_dir):
    flights = tables.flights(spark, f"{data_dir}/sf0.001")
    silver.run_silver(spark, flights, "silver_kept")
    before = [spark.table(f"silver_kept.{t}").count() for t in silver.OUTPUT_COLUMNS]
    with pytest.raises(silver.SilverError):
        silver.run_silver(spark, flights.withColumn("airline", F.lit(None).cast("string")), "silver_kept")
    assert [spark.table(f"silver_kept.{t}").count() for t in silver.OUTPUT_COLUMNS] == before


def test_bronze_without_acceptable_lines_writes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{root}/flight_files.parquet").where("line_number = 1")
    with pytest.raises(catalog.CheckError):
        bronze.run_bronze(spark, lines, tables.airlines(spark, root), tables.airports(spark, root), "bronze_none")
    assert not spark.catalog.tableExists("bronze_none.airlines")


def test_streamed_batches_are_read_by_uri(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/batch=0")
    assert jobs.read_bronze_sink(spark, f"file:{tmp_path}", spark.range(1).schema).count() == 5
    assert jobs.read_bronze_sink(spark, f"file:{tmp_path}/none", spark.range(1).schema).count() == 0
