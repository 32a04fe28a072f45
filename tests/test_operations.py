"""Deliveries are appended once, forecasts hold the ranges they promise, predictions need no complete row,
connections are found in one pass."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from contrail.models import arrival_delay, forecasting
from contrail.operators import upsert
from contrail.plans import deliveries
from contrail.schemas import FLIGHTS
from contrail.sources import catalog, delivered_csv, tables


def test_deliveries_are_appended_once_across_restarts(spark, data_dir):
    lines = tables.flight_files(spark, f"{data_dir}/sf0.01")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    content = {n: [] for n in names}
    for r in lines.orderBy("file_name", "line_number").collect():
        text = r.line.removeprefix("﻿") if r.line_number == 1 else r.line
        content[r.file_name].append(text.removesuffix("\r"))
    content = {n: tuple(x for x in c if x) for n, c in content.items()}
    accepted = {r.file_name: r["count"] for r in delivered_csv.accepted_rows(delivered_csv.parse_lines(lines)).groupBy("file_name").count().collect()}
    want, first, total = [], {}, 0
    for n in names:
        repeat = first.setdefault(content[n], n) != n
        total += 0 if repeat else accepted.get(n, 0)
        want.append((n, "repeat" if repeat else "appended", first[content[n]] if repeat else None, 0 if repeat else accepted.get(n, 0), total))
    assert any(r[1] == "repeat" for r in want)
    first_of_all = lines.where(F.col("file_name") == names[0])
    held = deliveries.append_deliveries(spark, first_of_all, "appended").first().bronze_rows
    assert 0 < held < total
    files = set(spark.table("appended.flights").inputFiles())
    for _ in range(2):
        ledger = deliveries.append_deliveries(spark, lines, "appended")
        assert sorted(map(tuple, ledger.collect())) == want
    assert spark.table("appended.flights").count() == total and files <= set(spark.table("appended.flights").inputFiles())


def test_a_stopped_run_is_done_again_without_doubling_rows(spark, data_dir, monkeypatch):
    lines = tables.flight_files(spark, f"{data_dir}/sf0.001")
    write = catalog.overwrite_partitions

    def stop_before_the_ledger(df, database, table, column):
        if table == "deliveries":
            raise KeyboardInterrupt
        write(df, database, table, column)

    monkeypatch.setattr(catalog, "overwrite_partitions", stop_before_the_ledger)
    try:
        deliveries.append_deliveries(spark, lines, "stopped")
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(catalog, "overwrite_partitions", write)
    ledger = deliveries.append_deliveries(spark, lines, "stopped")
    assert spark.table("stopped.flights").count() == ledger.agg(F.max("bronze_rows")).first()[0]


def test_ranges_hold_most_of_the_months_that_follow(spark):
    """Made-up series with a season, a trend and noise, and one that never changes."""
    draw, rows, months = np.random.default_rng(4), [], [dt.date(2013 + m // 12, m % 12 + 1, 1) for m in range(54)]
    for s in range(60):
        season = draw.uniform(0, 80, 12)
        rows += [(f"s{s}", d, float(500 + 3 * m + season[m % 12] + draw.normal(0, 10))) for m, d in enumerate(months)]
    rows += [("flat", d, 7.0) for d in months] + [("short", months[40], 5.0)]
    series = spark.createDataFrame(rows, "unique_id string, ds date, y double")
    found = forecasting.forecast_intervals(series.where(F.col("ds") <= months[44]), months[44])
    assert found.count() == 62 * 9 and found.where("yhat is null or lo_90 > yhat or hi_90 < yhat").isEmpty()
    assert {tuple(r) for r in found.where("unique_id = 'flat'").select("yhat", "lo_90", "hi_90").collect()} == {(7.0, 7.0, 7.0)}
    held = found.join(series.where("unique_id like 's%' and unique_id != 'short'"), ["unique_id", "ds"])
    inside = held.agg(F.avg(F.col("y").between(F.col("lo_90"), F.col("hi_90")).cast("int"))).first()[0]
    assert 0.85 <= inside <= 0.98


def test_arrival_delays_are_predicted_for_rows_that_lack_values(spark, data_dir):
    flights = tables.flights(spark, f"{data_dir}/sf0.001")
    model = arrival_delay.learn(arrival_delay.known_arrivals(flights))
    bare = flights.limit(20).withColumns({c: F.lit(None).cast(t) for c, t in flights.dtypes if c not in ("year", "scheduled_departure")})
    odd = flights.limit(20).withColumns({c: F.lit(float("nan")) for c in ("departure_delay", "departure_time", "distance")})
    for rows in (bare, odd, flights):
        found = arrival_delay.predict(rows, model)
        assert found.count() == rows.count() and found.where("predicted_delay is null or isnan(predicted_delay)").isEmpty()
    nothing = arrival_delay.learn(arrival_delay.known_arrivals(flights.where("false")))
    assert arrival_delay.predict(bare, nothing).where("predicted_delay = 0").count() == 20


def _flight(number, origin, destination, leaves, lands, **other):
    """A made-up flight of one airline and day, on time unless told otherwise."""
    row = dict(year=2015, month=3, day=4, day_of_week=3, airline="AA", flight_number=number, origin_airport=origin,
               destination_airport=destination, scheduled_departure=leaves, scheduled_arrival=lands, departure_delay=0.0,
               arrival_delay=0.0, diverted=0, cancelled=0, distance=100.0, source_file="a.csv", loaded_at=dt.datetime(2015, 4, 2))
    return tuple((row | other).get(name) for name in FLIGHTS.names)


def test_narrowed_flights_have_the_same_current_versions(spark):
    nan = float("nan")
    other = [{}, {}, {"taxi_in": 0.0}, {"taxi_in": -0.0}, {"taxi_in": nan}, {"taxi_in": nan}, {"taxi_out": 0.0}, {"tail_number": ""},
             {"tail_number": "N1"}, {"cancellation_reason": "N1"}, {"tail_number": "N1", "loaded_at": dt.datetime(2015, 4, 1)}]
    flights = spark.createDataFrame([_flight(1, "AAA", "HUB", 800, 1000, **o) for o in other], FLIGHTS)
    assert upsert.current_versions(flights).count() == 7
    assert upsert.current_versions(upsert.narrowed(flights, ["arrival_delay"])).count() == 7
