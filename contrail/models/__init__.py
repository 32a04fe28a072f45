"""Models fitted by Spark: least squares with its inference, and seasonal forecasts."""
