"""Approximate queries against brute force, and the write jobs against their laws."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from contrail.operators import kpis, sampling, upsert
from contrail.plans import silver, sketches
from contrail.sources import tables
from tests.helpers import canonical


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _duck(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flights AS SELECT * FROM read_parquet('{root}/flights.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_tails_within_bounds(spark, root):
    got = {r.airline: r.approx_tails
           for r in sketches.approx_distinct_tails_by_airline(spark, root).collect()}
    exact = dict(_duck(root, "SELECT airline, count(DISTINCT tail_number) FROM flights "
                             "WHERE airline IS NOT NULL GROUP BY airline"))
    assert set(got) == set(exact)
    for airline, true in exact.items():
        if true < 100:
            assert got[airline] == true
        else:
            assert abs(got[airline] - true) <= 0.05 * true


def _rank_ok(values, v, q, n):
    # Ranks are whole numbers, so for tiny groups the tolerance is at least one rank.
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target, tol = q * n, max(0.01 * n, 1.0)
    return v in values and (lo - tol <= target <= hi + tol)


def test_delay_quantiles_ranks(spark, root):
    rows = sketches.delay_quantiles_by_airline(spark, root).collect()
    data = {}
    for airline, v in _duck(root, "SELECT airline, arrival_delay FROM flights WHERE airline IS "
                                  "NOT NULL AND arrival_delay IS NOT NULL AND NOT isnan(arrival_delay)"):
        data.setdefault(airline, []).append(v)
    assert {r.airline for r in rows} == set(data)
    for r in rows:
        values = sorted(data[r.airline])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, r.n)


def test_sample_is_exact_size_and_repeatable(spark, root):
    flights = tables.flights(spark, root)
    total = flights.count()
    n = total // 3
    a = sampling.sample_exact(flights, n, seed=7)
    b = sampling.sample_exact(flights, n, seed=7)
    rows_a = canonical(tuple(r) for r in a.collect())
    assert len(rows_a) == n
    assert rows_a == canonical(tuple(r) for r in b.collect())
    # A sample never holds a row more often than the table does.
    table_counts = {}
    for r in canonical(tuple(r) for r in flights.collect()):
        table_counts[r] = table_counts.get(r, 0) + 1
    sample_counts = {}
    for r in rows_a:
        sample_counts[r] = sample_counts.get(r, 0) + 1
    assert all(sample_counts[r] <= table_counts[r] for r in sample_counts)
    assert sampling.sample_exact(flights, total + 5, seed=1).count() == total


def test_sample_is_roughly_uniform(spark):
    # Made-up rows 0..999; each is drawn with probability 0.1 over 40 seeds.
    df = spark.range(1000).withColumnRenamed("id", "v")
    hits = 0
    for seed in range(40):
        hits += sampling.sample_exact(df, 100, seed=seed).where("v < 500").count()
    expected = 40 * 50
    assert abs(hits - expected) < 5 * math.sqrt(expected)


def test_upsert_is_batch_and_order_independent(spark, root):
    flights = tables.flights(spark, root)
    whole = canonical(tuple(r) for r in upsert.current_versions(flights).collect())
    cut = flights.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    first, second = flights.where(F.col("loaded_at") < cut), flights.where(F.col("loaded_at") >= cut)
    merged = upsert.merge_batch(upsert.current_versions(second), first)
    assert canonical(tuple(r) for r in merged.collect()) == whole
    again = upsert.merge_batch(merged, first)
    assert canonical(tuple(r) for r in again.collect()) == whole


def test_month_refresh_leaves_other_months_untouched(spark, root):
    flights = tables.flights(spark, root)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "daily_refresh_test")
    silver.write_daily_by_month(kpis.flights_daily(flights.where("month <> 3")), path)
    before = {}
    for dirpath, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet") and "month=3" not in dirpath:
                full = os.path.join(dirpath, f)
                before[full] = os.stat(full).st_mtime_ns
    months = silver.refresh_daily_months(flights, flights.where("month = 3"), path)
    assert months == [3]
    for full, mtime in before.items():
        assert os.stat(full).st_mtime_ns == mtime
    got = canonical(tuple(r) for r in silver.read_daily(spark, path).collect())
    want = canonical(tuple(r) for r in kpis.flights_daily(flights).collect())
    assert got == want


def test_silver_build_control_totals(spark, root):
    totals = {r.table_name: r for r in silver.silver_build(spark, root).collect()}
    n = tables.flights(spark, root).count()
    assert set(totals) == {"flights_daily", "flights_monthly", "flights_by_airport"}
    assert all(t.rows_read == n and t.files_read >= 1 for t in totals.values())
    assert [totals[t].columns_written for t in ("flights_daily", "flights_monthly",
                                                "flights_by_airport")] == [8, 7, 6]
    daily = spark.table("silver.flights_daily")
    assert daily.count() == totals["flights_daily"].rows_written
