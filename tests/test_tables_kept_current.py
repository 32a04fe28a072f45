"""Files read in splits, tables merged month by month, streams without repeats, and layers
that feed each other."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import upsert
from contrail.plans import bronze, gold, silver
from contrail.schemas import FLIGHT_NAMES, FLIGHTS
from contrail.sources import delivered_csv, tables
from contrail.streaming import jobs
from tests.helpers import canonical


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_large_files_are_split_and_equal_names_stay_apart(spark, tmp_path):
    # Made-up lines of uneven length.
    texts = {"a": [f"{i}," + "x" * (i % 50) for i in range(3000)], "b": ["h", "", "only\r"]}
    for folder, lines in texts.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "f.csv").write_bytes("".join(f"{x}\n" for x in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        assert spark.read.text(f"{tmp_path}/*/f.csv").rdd.getNumPartitions() > 5
        found = delivered_csv.read_delivered_files(spark, f"{tmp_path}/*/f.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(f"{folder}/f.csv", i, x) for folder, lines in texts.items() for i, x in enumerate(lines, 1)]
    assert sorted(("/".join(r.file_name.split("/")[-2:]), r.line_number, r.line) for r in found) == want


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_the_months_of_the_batch(spark, root, tmp_path):
    flights, path = tables.flights(spark, root), str(tmp_path / "current")
    late = flights.where("month = 3 and day > 10")
    upsert.merge_into_table(flights.where("not (month = 3 and day > 10)"), path)
    before = _files(path)
    want = canonical(tuple(r) for r in upsert.current_versions(flights).collect())
    for _ in range(2):  # merging a batch again changes nothing
        upsert.merge_into_table(late, path)
        got = upsert.read_current(spark, path, flights.schema)
        assert canonical(tuple(r) for r in got.collect()) == want
    after = _files(path)
    other = {f for f in before if "/month=3/" not in f}
    assert other and all(after[f] == before[f] for f in other)


def test_each_record_is_passed_on_once_across_batches_and_restarts(spark, root, tmp_path):
    flights = tables.flights(spark, root)
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    halves = flights.where("day <= 15"), flights.where("day > 10")
    for half in halves:  # the job stops after each run
        half.repartition(3).write.mode("append").parquet(landing)
        jobs.dedup_stream(spark, landing, sink, checkpoint, max_files_per_trigger=2)
    got = jobs.read_bronze_sink(spark, sink, FLIGHTS)
    want = halves[0].unionByName(halves[1]).select(*FLIGHT_NAMES).distinct()
    assert canonical(tuple(r) for r in got.select(*FLIGHT_NAMES).collect()) == \
        canonical(tuple(r) for r in want.collect())


def test_layers_feed_each_other(spark, root):
    written = bronze.run_bronze(spark, tables.flight_files(spark, root), tables.airlines(spark, root),
                                tables.airports(spark, root), "chain_bronze")
    flights = spark.table("chain_bronze.flights")
    totals = silver.run_silver(spark, flights, "chain_silver").collect()
    assert {t.rows_read for t in totals} == {written["flights"]}
    assert spark.table("chain_silver.flights_daily").agg(F.sum("total_flights")).first()[0] == written["flights"]
    assert gold.run_gold(spark, "chain_gold", source_database="chain_bronze")["rows_written"] >= written["flights"]
