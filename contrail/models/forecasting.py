"""Monthly flight series and their seasonal forecasts, as plain aggregations and joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import month_start

DEFAULT_CUTOFF = dt.date(2016, 9, 1)
HORIZON = 9
#: Steps that held-out months cover, and the share of true values that a range should hold.
HOLDOUT_STEPS, RANGE_SHARE = 3, 0.9


def build_series(flights: DataFrame) -> DataFrame:
    """Monthly counts of flights with a flight number and an airline: one series per
    airline plus the network total 'ALL', as ``(unique_id, ds, y)``."""
    per_airline = (flights.where(F.col("flight_number").isNotNull()
                                 & F.col("airline").isNotNull())
                   .groupBy("airline", month_start().alias("ds"))
                   .agg(F.count(F.lit(1)).alias("n")))
    airline_rows = per_airline.select(F.col("airline").alias("unique_id"), "ds",
                                      F.col("n").cast("double").alias("y"))
    total = per_airline.groupBy("ds").agg(F.sum("n").alias("n")).select(
        F.lit("ALL").alias("unique_id"), "ds", F.col("n").cast("double").alias("y"))
    return airline_rows.unionByName(total).where(F.col("ds").isNotNull())


def split_by_time(series: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Label each row 'train' (ds <= cutoff) or 'test'."""
    return series.withColumn("split", F.when(F.col("ds") <= F.lit(cutoff), "train")
                             .otherwise("test"))


def seasonal_forecast(train: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast up to twelve months past each series' last one: ``unique_id, ds, step, yhat``.

    A month is forecast as the same month a year earlier plus the mean yearly change over the
    last twelve months. Values meet by date, so a gap shifts nothing; a month whose value a
    year earlier is missing has a NULL forecast.
    """
    last = train.groupBy("unique_id").agg(F.max("ds").alias("last"))
    earlier = train.select("unique_id", F.add_months("ds", 12).alias("ds"), F.col("y").alias("before"))
    change = (train.join(earlier, ["unique_id", "ds"]).join(last, "unique_id")
              .where(F.col("ds") > F.add_months("last", -12))
              .groupBy("unique_id").agg(F.avg(F.col("y") - F.col("before")).alias("change")))
    steps = (last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("ds", F.add_months("last", F.col("step"))))
    return (steps.join(earlier, ["unique_id", "ds"], "left").join(change, "unique_id", "left")
            .select("unique_id", "ds", "step",
                    (F.col("before") + F.coalesce("change", F.lit(0.0))).alias("yhat")))


def forecast_error(forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean absolute error of each series over the months that have an actual value."""
    return (forecasts.join(actual.select("unique_id", "ds", "y"), ["unique_id", "ds"])
            .groupBy("unique_id").agg(F.count("yhat").alias("months"),
                                      F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae")))


def forecast_intervals(train: DataFrame, after: dt.date = DEFAULT_CUTOFF, horizon: int = HORIZON,
                       holdout: int = HOLDOUT_STEPS, share: float = RANGE_SHARE) -> DataFrame:
    """Forecast the ``horizon`` months after a date with ranges: ``unique_id, ds, step, segment,
    yhat, lo_90, hi_90``.

    A month is forecast from the same month a year earlier and the mean yearly change. Where that
    month is missing, the mean of the series stands in. The range is as wide as ``share`` of the
    same forecasts' errors within the training months, a little more for short series. Without a
    year to compare with there are no errors, and the range is NULL.
    """
    earlier = train.select("unique_id", F.add_months("ds", 12).alias("ds"), F.col("y").alias("before"))
    yearly = train.join(earlier, ["unique_id", "ds"]).select("unique_id", "ds", (F.col("y") - F.col("before")).alias("step_up"))
    mean = yearly.groupBy("unique_id").agg(
        F.coalesce(F.avg(F.when(F.col("ds") > F.add_months(F.lit(after), -12), F.col("step_up"))), F.lit(0.0)).alias("change"))
    errors = (yearly.join(mean, "unique_id").groupBy("unique_id", "change")
              .agg((F.percentile(F.abs(F.col("step_up") - F.col("change")), F.lit(share))
                    * (1 + 2 / F.count(F.lit(1)))).alias("reach")))
    series = train.groupBy("unique_id").agg(F.avg("y").alias("level"))
    steps = (series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("ds", F.add_months(F.lit(after), F.col("step"))))
    yhat = F.greatest(F.coalesce(F.col("before") + F.coalesce("change", F.lit(0.0)), F.col("level")), F.lit(0.0))
    return (steps.join(earlier, ["unique_id", "ds"], "left").join(errors, "unique_id", "left").withColumn("yhat", yhat)
            .select("unique_id", "ds", "step", F.when(F.col("step") <= holdout, "holdout").otherwise("outlook").alias("segment"),
                    "yhat", F.greatest(F.col("yhat") - F.col("reach"), F.col("reach") * 0).alias("lo_90"),
                    (F.col("yhat") + F.col("reach")).alias("hi_90")))
