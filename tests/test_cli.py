"""The command line lists the runnable queries and writes a result."""

from __future__ import annotations

import os

from contrail.__main__ import main, runnable


def test_runnable_queries_return_dataframes():
    jobs = runnable()
    assert {"flights_daily", "gold_flights", "silver_build", "seasonal_forecast",
            "streaming_daily_kpis", "airline_scorecard"} <= set(jobs)
    assert "register_source_tables" not in jobs


def test_run_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "monthly")
    main(["run", "flights_monthly", "--root", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
