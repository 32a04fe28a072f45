"""Layers are replaced only by checked tables, and dropping a table removes just its own files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import bronze, gold, lakehouse, silver
from contrail.sources import catalog, tables


def folder(spark, table: str) -> str:
    rows = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first().data_type


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return tables.flight_files(spark, root), tables.airlines(spark, root), tables.airports(spark, root)


def test_build_twice_gives_the_same_tables(spark, sources):
    names = ("b1", "s1", "g1")
    first = lakehouse.run_lakehouse(spark, *sources, names).collect()
    assert lakehouse.run_lakehouse(spark, *sources, names).collect() == first
    assert [r.columns_written for r in first] == [33, 2, 7, 8, 7, 6, 20]
    flights = spark.table("b1.flights")
    assert {r.flights for r in first if r.table_name in ("flights", "flights_daily", "flights_monthly", "gold_flights")} >= {flights.count()}
    assert sorted(t.name for t in spark.catalog.listTables("g1")) == ["gold_flights"]


def test_failed_checks_leave_each_layer_as_it_was(spark, sources):
    lines, airlines, airports = sources
    names = ("b2", "s2", "g2")
    lakehouse.run_lakehouse(spark, *sources, names)
    seen = lambda: {t: (folder(spark, t), spark.table(t).count()) for t in
                    ("b2.flights", "b2.airlines", "s2.flights_daily", "s2.flights_monthly", "g2.gold_flights")}
    before = seen()
    with pytest.raises(catalog.CheckError):
        bronze.run_bronze(spark, lines.where("line_number = 1"), airlines, airports, "b2")
    with pytest.raises(silver.SilverError):
        silver.run_silver(spark, spark.table("b2.flights").withColumn("airline", F.lit(None).cast("string")), "s2")
    catalog.write_table(airlines.withColumn("airline", F.lit(None).cast("string")), "b3", "airlines")
    catalog.write_table(airports, "b3", "airports")
    catalog.write_table(spark.table("b2.flights"), "b3", "flights")
    with pytest.raises(gold.GoldCheckError):
        gold.run_gold(spark, "g2", source_database="b3")
    assert seen() == before
    assert not [t.name for d in ("b2", "g2") for t in spark.catalog.listTables(d) if "__" in t.name]


def test_only_the_partitions_at_hand_are_replaced(spark):
    rows = spark.range(12).selectExpr("id", "id % 3 AS month")
    mode = spark.conf.get(catalog.OVERWRITE_MODE)
    catalog.overwrite_partitions(rows, "p1", "t", "month")
    catalog.overwrite_partitions(rows.where("id = 1"), "p1", "t", "month")
    assert {(r.month, r["count"]) for r in spark.table("p1.t").groupBy("month").count().collect()} == {(0, 4), (1, 1), (2, 4)}
    assert spark.conf.get(catalog.OVERWRITE_MODE) == mode


def test_a_whole_build_leaves_no_month_of_an_earlier_one(spark, sources, data_dir):
    silver.run_silver(spark, tables.flights(spark, f"{data_dir}/sf0.001"), "s4")
    months = spark.table("s4.flights_daily").select("month").distinct().count()
    silver.run_silver(spark, tables.flights(spark, f"{data_dir}/sf0.001").where("month = 3"), "s4")
    assert spark.table("s4.flights_daily").select("month").distinct().count() == months > 2
    found = lakehouse.run_lakehouse(spark, *sources, ("b4", "s4", "g4")).where("table_name = 'flights_daily'").first()
    assert found.flights == spark.table("b4.flights").count() == spark.table("s4.flights_daily").agg(F.sum("total_flights")).first()[0]


def test_append_leaves_earlier_files_and_dropping_removes_all_of_them(spark, tmp_path):
    assert catalog.write_table(spark.range(3), "d1", "t", mode="append") == 3
    where = folder(spark, "d1.t")
    files = set(spark.table("d1.t").inputFiles())
    assert catalog.write_table(spark.range(2), "d1", "t", mode="append") == 5
    assert files < set(spark.table("d1.t").inputFiles())
    catalog.drop_table(spark, "d1", "t")
    catalog.drop_table(spark, "d1", "t")
    assert not tables.path_exists(spark, where)
    assert catalog.write_table(spark.range(1), "d1", "t") == 1
    spark.range(4).write.parquet(f"{tmp_path}/own")
    catalog.register_parquet(spark, "d1", "source", f"{tmp_path}/own")
    catalog.drop_table(spark, "d1", "source")
    assert spark.read.parquet(f"{tmp_path}/own").count() == 4
