"""Runnable forecasting queries over a folder of source tables.

The series are the monthly flight counts of the network ('ALL') and of every airline;
months up to 2016-09-01 train the models and the last three months are held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.models import forecasting as fc
from contrail.sources import tables


def build_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flight counts, network-wide and per airline, in long form."""
    return fc.build_series(tables.flights(spark, root))


def split_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Every series split into training and test months at the cut-off."""
    return fc.split_by_time(build_series(spark, root))


def seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every series forecast nine months past the cut-off."""
    return fc.seasonal_forecast(split_by_time(spark, root).where("split = 'train'"))


def seasonal_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the forecasts over the held-out months."""
    series = split_by_time(spark, root)
    return fc.forecast_error(fc.seasonal_forecast(series.where("split = 'train'")), series.where("split = 'test'"))


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every series forecast nine months past the cut-off, with 90 % ranges."""
    return fc.forecast_intervals(split_by_time(spark, root).where("split = 'train'"))
