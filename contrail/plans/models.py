"""Runnable regression queries over a folder of source tables.

The delay regression explains arrival delay by departure delay, distance and the five
cause delays over every complete operated flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.expressions import nan_to_null
from contrail.models import regression
from contrail.sources import tables


def regression_frame(spark: SparkSession, root: str) -> DataFrame:
    """Complete cases for the delay regression."""
    return regression.regression_frame(tables.flights(spark, root))


def _fit(spark: SparkSession, root: str):
    frame = regression_frame(spark, root)
    return frame, regression.ols_fit(frame)


def ols_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the delay regression, one row per term."""
    _, fit = _fit(spark, root)
    return regression.coefficients_frame(spark, fit)


def ols_predict(spark: SparkSession, root: str) -> DataFrame:
    """Fitted value and residual of every row used in the regression."""
    frame, fit = _fit(spark, root)
    return regression.ols_predict(frame, fit)


def ols_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows used, R squared and RMSE."""
    frame, fit = _fit(spark, root)
    return regression.ols_metrics(spark, regression.ols_predict(frame, fit))


def ols_inference(spark: SparkSession, root: str) -> DataFrame:
    """Standard errors, t, p and 95% intervals of the coefficients."""
    frame, fit = _fit(spark, root)
    ssr = regression.residual_sums(regression.ols_predict(frame, fit))["ssr"]
    return regression.ols_inference(spark, fit, ssr)


def ols_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted R squared, F test, likelihood, information criteria, residual shape
    tests, Durbin-Watson (in the order of the frame's columns) and condition number."""
    frame, fit = _fit(spark, root)
    return regression.ols_diagnostics(spark, fit, regression.ols_predict(frame, fit))


def residual_qq(spark: SparkSession, root: str) -> DataFrame:
    """Sorted residuals against normal quantiles with a reference line."""
    frame, fit = _fit(spark, root)
    return regression.residual_qq(regression.ols_predict(frame, fit))


def ols_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per-airline regression of arrival delay on departure delay and distance."""
    f = tables.flights(spark, root).where(F.col("airline").isNotNull())
    f = f.where((F.col("cancelled") == 0) & F.col("arrival_delay").isNotNull())
    cols = regression.FRAME_COLUMNS
    f = f.select("airline", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    f = f.na.drop(how="any", subset=cols)
    return regression.ols_by_group(f, "airline", "arrival_delay", "departure_delay", "distance")
