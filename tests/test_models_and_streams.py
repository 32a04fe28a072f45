"""Regression against NumPy, forecasting laws, graph answers on a hand-made network,
surrogate keys, and streaming jobs that stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.models import forecasting, regression
from contrail.operators import kpis
from contrail.operators.cleaning import add_surrogate_key
from contrail.plans import bronze as bronze_plan
from contrail.schemas import FLIGHT_FILES
from contrail.sources import delivered_csv, tables
from contrail.streaming import jobs
from tests.helpers import canonical


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _frame_numpy(root):
    con = duckdb.connect()
    cols = ", ".join(regression.FRAME_COLUMNS)
    arr = con.execute(f"SELECT {cols} FROM read_parquet('{root}/flights.parquet') "
                      "WHERE cancelled = 0 AND arrival_delay IS NOT NULL").fetchnumpy()
    m = np.column_stack([np.ma.filled(np.ma.asarray(arr[c]).astype(float), np.nan)
                         for c in regression.FRAME_COLUMNS])
    return m[~np.isnan(m).any(axis=1)]


def test_ols_matches_numpy(spark, root):
    frame = regression.regression_frame(tables.flights(spark, root))
    fit = regression.ols_fit(frame)
    m = _frame_numpy(root)
    design = np.column_stack([np.ones(len(m)), m[:, 1:]])
    want, *_ = np.linalg.lstsq(design, m[:, 0], rcond=None)
    assert fit.n == len(m)
    assert np.allclose(fit.coefficients, want, rtol=1e-6, atol=1e-6)


def test_noisy_ols_inference_matches_numpy(spark):
    # Made-up data: y = 3 + 2 x1 - x2 + noise.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 2))
    y = 3 + 2 * x[:, 0] - x[:, 1] + rng.normal(scale=0.5, size=500)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
                               "x1 double, x2 double, y double").repartition(4)
    fit = regression.ols_fit(df, "y", ["x1", "x2"])
    design = np.column_stack([np.ones(500), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    s2 = resid @ resid / (500 - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(design.T @ design)))
    inf = {r.term: r for r in regression.ols_inference(spark, fit, float(resid @ resid)).collect()}
    assert np.allclose([inf[t].coefficient for t in ("const", "x1", "x2")], beta, rtol=1e-9)
    assert np.allclose([inf[t].std_error for t in ("const", "x1", "x2")], se, rtol=1e-6)
    # Two-sided 95% interval half-width over the standard error is about 1.965 at 497 df.
    half = (inf["x1"].ci_high - inf["x1"].ci_low) / 2 / inf["x1"].std_error
    assert abs(half - 1.9648) < 1e-3


def test_residual_qq_positions(spark, root):
    frame = regression.regression_frame(tables.flights(spark, root))
    predicted = regression.ols_predict(frame, regression.ols_fit(frame))
    qq = regression.residual_qq(predicted).orderBy("i").collect()
    n = len(qq)
    assert [r.i for r in qq] == list(range(1, n + 1))
    assert all(a.residual <= b.residual for a, b in zip(qq, qq[1:]))
    from statistics import NormalDist
    for r in qq[:: max(1, n // 50)]:
        assert abs(r.theoretical - NormalDist().inv_cdf(r.i / (n + 1))) < 1e-6


def test_surrogate_key_is_dense_and_ordered(spark):
    # Made-up rows with repeated order keys.
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "k int, v int").repartition(5)
    keyed = add_surrogate_key(df, ["k", "v"], partitions=4).collect()
    ids = sorted(r.id for r in keyed)
    assert ids == list(range(1, 201))
    by_id = sorted(keyed, key=lambda r: r.id)
    assert [(r.k, r.v) for r in by_id] == sorted((r.k, r.v) for r in keyed)


def test_seasonal_forecast_of_a_known_series(spark):
    # Two years that differ by 12 in every month but one, which is missing.
    rows = [("a", dt.date(2014 + k // 12, k % 12 + 1, 1), float(100 + k)) for k in range(24) if k != 13]
    series = spark.createDataFrame(rows, "unique_id string, ds date, y double")
    found = {r.step: r.yhat for r in forecasting.seasonal_forecast(series).collect()}
    assert found == {k: None if k == 2 else 123.0 + k for k in range(1, 10)}
    actual = series.withColumns({"ds": F.add_months("ds", 12), "y": F.col("y") + 10})
    assert forecasting.forecast_error(forecasting.seasonal_forecast(series), actual).first()[1:] == (8, 2.0)


def _split_lines_by_file(spark, root, landing):
    """Land each delivered file as its own Parquet file, in file-name order."""
    lines = tables.flight_files(spark, root)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        (lines.where(F.col("file_name") == name).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(landing, f"part-{i:04d}")))
    return names


def test_bronze_stream_restarts_without_loss_or_repeats(spark, root, tmp_path):
    staging, landing = str(tmp_path / "staging"), str(tmp_path / "landing")
    names = _split_lines_by_file(spark, root, staging)
    os.makedirs(landing)
    flights_sink, q_sink = str(tmp_path / "flights"), str(tmp_path / "quarantine")
    checkpoint = str(tmp_path / "checkpoint")
    half = len(names) // 2
    for i in range(len(names)):
        src = os.path.join(staging, f"part-{i:04d}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{i:04d}-{f}"))
        if i in (half - 1, len(names) - 1):
            # The job stops after each run and restarts from its checkpoint.
            jobs.bronze_stream(spark, landing, flights_sink, q_sink, checkpoint,
                               max_files_per_trigger=1)
    got = canonical(tuple(r) for r in jobs.read_bronze_sink(
        spark, flights_sink, delivered_csv.accepted_rows(
            delivered_csv.parse_lines(tables.flight_files(spark, root))).schema).collect())
    want = canonical(tuple(r) for r in delivered_csv.accepted_rows(
        delivered_csv.parse_lines(tables.flight_files(spark, root))).collect())
    assert got == want


def test_daily_kpi_stream_over_batches_equals_batch(spark, root, tmp_path):
    flights = tables.flights(spark, root)
    landing = str(tmp_path / "landing")
    days = sorted(r.d for r in flights.select(F.to_date("loaded_at").alias("d")).distinct()
                  .collect())
    cut = days[len(days) // 2]
    first = flights.where(F.to_date("loaded_at") < F.lit(cut))
    second = flights.where(F.to_date("loaded_at") >= F.lit(cut))
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    first.write.parquet(os.path.join(landing, "a"))
    jobs.daily_kpis_stream(spark, landing + "/*", sink, checkpoint)
    second.write.parquet(os.path.join(landing, "b"))
    jobs.daily_kpis_stream(spark, landing + "/*", sink, checkpoint)
    got = canonical(tuple(r) for r in spark.read.parquet(sink).collect())
    want = canonical(tuple(r) for r in kpis.flights_daily(flights).collect())
    assert got == want


def test_catalog_listing_registers_sources(spark, root):
    rows = bronze_plan.catalog_listing(spark, root).collect()
    landing = {r.table_name for r in rows if r.database == "landing"}
    assert landing == {"flights", "airlines", "airports", "flight_files"}
    assert {"bronze", "silver", "gold"} <= {r.database for r in rows}


def test_line_schema_is_the_declared_one(spark, root):
    assert tables.flight_files(spark, root).schema.simpleString() == FLIGHT_FILES.simpleString()


def test_diagnostics_match_direct_formulas(spark):
    # Made-up data with a known order column t: y = 1 + 0.5 x + noise.
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=n)
    y = 1 + 0.5 * x + rng.normal(scale=0.3, size=n)
    df = spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "t long, x double, y double").repartition(3)
    fit = regression.ols_fit(df, "y", ["x"])
    predicted = regression.ols_predict(df, fit, "y")
    diag = regression.ols_diagnostics(spark, fit, predicted, order_by=["t"], y_col="y").first()
    design = np.column_stack([np.ones(n), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    e = y - design @ beta
    ssr = float(e @ e)
    assert abs(diag.durbin_watson - np.sum(np.diff(e) ** 2) / ssr) < 1e-9
    assert abs(diag.condition_number - np.linalg.cond(design)) / np.linalg.cond(design) < 1e-9
    llf = -n / 2 * (np.log(2 * np.pi) + np.log(ssr / n) + 1)
    assert abs(diag.log_likelihood - llf) < 1e-6
    m2 = np.mean((e - e.mean()) ** 2)
    skew = np.mean((e - e.mean()) ** 3) / m2 ** 1.5
    kurt = np.mean((e - e.mean()) ** 4) / m2 ** 2
    assert abs(diag.skew - skew) < 1e-9 and abs(diag.kurtosis - kurt) < 1e-9
    assert abs(diag.jarque_bera - n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)) < 1e-6


def test_one_predictor_fit_matches_duckdb_regr(spark, root):
    frame = regression.regression_frame(tables.flights(spark, root))
    fit = regression.ols_fit(frame, "arrival_delay", ["departure_delay"])
    con = duckdb.connect()
    slope, intercept, r2 = con.execute(
        "SELECT regr_slope(arrival_delay, departure_delay), "
        "regr_intercept(arrival_delay, departure_delay), regr_r2(arrival_delay, departure_delay) "
        f"FROM read_parquet('{root}/flights.parquet') WHERE cancelled = 0 "
        "AND arrival_delay IS NOT NULL AND NOT isnan(departure_delay) "
        "AND distance IS NOT NULL AND air_system_delay IS NOT NULL AND airline_delay IS NOT NULL "
        "AND weather_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL "
        "AND security_delay IS NOT NULL AND departure_delay IS NOT NULL").fetchone()
    assert np.allclose(fit.coefficients, [intercept, slope], rtol=1e-9, atol=1e-9)
    metrics = regression.ols_metrics(spark, regression.ols_predict(frame, fit)).first()
    assert abs(metrics.r2 - r2) < 1e-9
