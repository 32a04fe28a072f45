"""Properties: KPI partials ignore batching, Gold keeps every flight, re-runs change
nothing."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.operators import gold, kpis
from contrail.plans import bronze
from contrail.sources import tables
from tests.helpers import canonical


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def daily(spark, root):
    return canonical(tuple(r) for r in kpis.flights_daily(tables.flights(spark, root)).collect())


@settings(max_examples=4, deadline=None)
@given(batches=st.integers(min_value=1, max_value=7), seed=st.integers(0, 1000))
def test_partials_ignore_batching(spark, root, daily, batches, seed):
    flights = tables.flights(spark, root)
    # Re-label rows into random batches, as if delivered in different files.
    batched = flights.withColumn("source_file", (F.rand(seed) * batches).cast("int").cast("string"))
    merged = kpis.merge_daily_partials(kpis.kpi_partials_by_file(batched))
    assert canonical(tuple(r) for r in merged.collect()) == daily


def test_gold_keeps_every_flight_with_unique_dimensions(spark, root):
    flights = tables.flights(spark, root)
    airlines = tables.airlines(spark, root).dropDuplicates(["iata_code"])
    airports = tables.airports(spark, root).dropDuplicates(["iata_code"])
    assert gold.gold_flights(flights, airlines, airports).count() == flights.count()


def test_bronze_rerun_changes_nothing(spark, root):
    first = bronze.bronze_ingest(spark, root)
    rows_first = canonical(tuple(r) for r in first.collect())
    second = bronze.bronze_ingest(spark, root)
    assert canonical(tuple(r) for r in second.collect()) == rows_first
