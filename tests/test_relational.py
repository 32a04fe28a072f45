"""The first-n relational rows, cut inside a file, against a brute-force numbering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import quality
from contrail.operators.cleaning import running_offsets
from contrail.plans import relational
from contrail.sources import tables


def test_a_failed_gate_stops_publication_before_the_database(spark, data_dir):
    """No database answers at this address, so another error would mean that a write was tried."""
    root = os.path.join(data_dir, "sf0.001")
    rows = relational.rows_to_load(tables.flight_files(spark, root), 50)
    airlines, airports = tables.airlines(spark, root), tables.airports(spark, root)
    with pytest.raises(quality.QualityGateError, match=r"flights.foreign_key\(airline\)=50"):
        relational.publish(spark, rows.withColumn("airline", F.lit("??")), airlines, airports, "jdbc:none:", {})
    with pytest.raises(quality.QualityGateError, match=r"airlines.unique_key\(iata_code\)"):
        relational.publish(spark, rows, airlines.unionByName(airlines), airports, "jdbc:none:", {})


def test_running_offsets(spark):
    # Made-up weights per key.
    rows = [(f"k{i:03d}", i % 5 + 1) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, w int").repartition(7)
    got = {r.key: r.start for r in running_offsets(df, ["key"], "w", name="start",
                                                   partitions=4).collect()}
    total, want = 0, {}
    for key, w in sorted(rows):
        want[key] = total
        total += w
    assert got == want


def test_list_csv_binds_by_name(spark, tmp_path):
    from contrail.schemas import AIRPORTS
    from contrail.sources.delivered_csv import read_list_csv

    # Made-up airport list: columns reordered, an NA marker, one missing column.
    path = tmp_path / "airports.csv"
    path.write_text("AIRPORT,IATA_CODE,LATITUDE,CITY,STATE\n"
                    "Alpha Field,AAA,40.5,Alpha,AL\n"
                    "Beta Strip,BBB,NA,NA,BE\n")
    rows = sorted(tuple(r) for r in read_list_csv(spark, str(path), AIRPORTS).collect())
    assert rows == [("AAA", "Alpha Field", "Alpha", "AL", None, 40.5, None),
                    ("BBB", "Beta Strip", None, "BE", None, None, None)]


def test_delivered_files_read_with_exact_lines(spark, tmp_path):
    from contrail.sources import delivered_csv

    # Made-up deliveries: carriage returns, a blank line, an NA marker, a byte-order
    # mark, a reordered header, an integral decimal and a non-numeric value.
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("YEAR,MONTH,DAY,AIRLINE\r\n2015,1,2,AA\r\n\r\n2015,NA,3,UA\r\n")
    (folder / "b.csv").write_bytes("\ufeffMONTH,YEAR\n2.0,2016\n1,x\n".encode("utf-8"))
    lines = delivered_csv.read_delivered_files(spark, str(folder))
    assert lines.first().file_name.startswith("file:/")
    lines = lines.withColumn("file_name", F.element_at(F.split("file_name", "/"), -1))
    assert sorted(tuple(r) for r in lines.collect()) == [
        ("a.csv", 1, "YEAR,MONTH,DAY,AIRLINE\r"), ("a.csv", 2, "2015,1,2,AA\r"),
        ("a.csv", 3, "\r"), ("a.csv", 4, "2015,NA,3,UA\r"),
        ("b.csv", 1, "MONTH,YEAR"), ("b.csv", 2, "2.0,2016"), ("b.csv", 3, "1,x")]
    parsed = delivered_csv.parse_lines(lines)
    accepted = sorted((r.file_name, r.line_number, r.year, r.month, r.day, r.airline)
                      for r in delivered_csv.accepted_rows(parsed).collect())
    assert accepted == [("a.csv", 2, 2015, 1, 2, "AA"), ("a.csv", 4, 2015, None, 3, "UA"),
                        ("b.csv", 2, 2016, 2, None, None)]
    rejected = [tuple(r) for r in delivered_csv.rejected_lines(parsed).collect()]
    assert rejected == [("b.csv", 3, "bad_value", "1,x")]


def test_bronze_job_from_files(spark, tmp_path):
    from contrail.plans import bronze

    # Made-up delivery and lists.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "f1.csv").write_text(
        "YEAR,MONTH,DAY,DAY_OF_WEEK,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT\n"
        "2015,1,2,5,AA,10,AAA,BBB\n2015,1,2,5,AA,11,AAA\n")
    (tmp_path / "airlines.csv").write_text("IATA_CODE,AIRLINE\nAA,Alpha Air\n")
    (tmp_path / "airports.csv").write_text("IATA_CODE,AIRPORT,CITY,STATE\nAAA,A,Ac,AS\nBBB,B,Bc,BS\n")
    written = bronze.run_bronze_from_files(spark, str(tmp_path / "in"),
                                           str(tmp_path / "airlines.csv"),
                                           str(tmp_path / "airports.csv"),
                                           database="bronze_files_test")
    assert written == {"airlines": 1, "airports": 2, "flights": 1, "flights_quarantine": 1}
    reasons = [r.reason for r in spark.table("bronze_files_test.flights_quarantine").collect()]
    assert reasons == ["field_count"]
