"""Silver job and incremental maintenance of the Silver and current-flights tables.

* :func:`run_silver` builds the three KPI tables from Bronze flights in one run, writes
  ``flights_daily`` partitioned by month (replacing only the months present) and
  replaces the other two, registers them in the silver database and returns control
  totals.
* :func:`refresh_daily_months` rewrites only the month partitions a batch of late or
  corrected rows touches.
* :func:`flights_upsert` keeps the current version of every flight.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.operators import kpis, upsert
from contrail.schemas import KPI_FLIGHT_COLUMNS
from contrail.session import checkpoint_root, new_work_dir
from contrail.sources import catalog, tables

log = logging.getLogger(__name__)

SILVER_DATABASE = "silver"
DAILY_COLUMNS = ["year", "month", "day", "total_flights", "total_delayed", "total_cancelled",
                 "avg_departure_delay", "avg_arrival_delay"]
OUTPUT_COLUMNS = {
    "flights_daily": DAILY_COLUMNS,
    "flights_monthly": ["month", "airline", "total_flights", "total_delayed", "total_cancelled",
                        "avg_arrival_delay", "on_time_pct"],
    "flights_by_airport": ["origin_airport", "total_departures", "total_delayed", "total_cancelled",
                           "avg_departure_delay", "pct_weather_delay"],
}
CONTROL_SCHEMA = ("table_name string, rows_read bigint, files_read bigint, "
                  "rows_written bigint, columns_written int")


class SilverError(RuntimeError):
    pass


def _check_output(name: str, df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SilverError(f"{name} lacks columns {missing}")
    if df.isEmpty():
        raise SilverError(f"{name} is empty")


def run_silver(spark: SparkSession, flights: DataFrame, database: str = SILVER_DATABASE,
               whole: bool = False) -> DataFrame:
    """Build, check, write and register the three KPI tables; return control totals. Months that
    ``flights`` lacks stay in ``flights_daily``, unless ``whole`` says that it holds them all.

    The facts are scanned once: a grouping-sets aggregation yields the partial sums of
    all three tables (a few rows per day, month-airline and airport), which are
    checkpointed and then finished and written table by table.
    """
    missing = [c for c in KPI_FLIGHT_COLUMNS if c not in flights.columns]
    if missing:
        raise SilverError(f"flights lacks KPI columns {missing}")
    catalog.ensure_database(spark, database)
    checkpoint_root(spark)
    files_read = len(flights.inputFiles())
    read_obs = Observation("silver_rows_read")
    observed_input = flights.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    partials = kpis.kpi_partials_all(observed_input).checkpoint()
    rows_read = read_obs.get["rows"]
    outputs = kpis.kpi_tables_from_partials(partials)
    for name, df in outputs.items():  # all checks come before the first write
        _check_output(name, df, OUTPUT_COLUMNS[name])
    written = {}
    with catalog.new_versions(spark, database) as layer:
        for name, df in outputs.items():
            if name != "flights_daily":
                written[name] = layer.add(name, df)
            elif whole:
                written[name] = layer.add(name, df.repartition("month"), partition_by=["month"])
        if not whole:
            obs = Observation("daily_written")
            catalog.overwrite_partitions(outputs["flights_daily"].observe(obs, F.count(F.lit(1)).alias("rows")),
                                         database, "flights_daily", "month")
            written["flights_daily"] = obs.get["rows"]
    totals = [(name, rows_read, files_read, written[name], len(df.columns)) for name, df in outputs.items()]
    for name, read, files, rows, _ in totals:
        log.info("silver control totals %s: read %d rows from %d files, wrote %d rows", name, read, files, rows)
    return spark.createDataFrame(totals, CONTROL_SCHEMA)


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the Silver job over the flights in ``root``; return its control totals."""
    return run_silver(spark, tables.flights(spark, root))


def write_daily_by_month(daily: DataFrame, path: str) -> None:
    """Write the daily KPI table partitioned by month, replacing only the months in
    ``daily`` (dynamic partition overwrite on a path write)."""
    (daily.repartition("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy("month").parquet(path))


def refresh_daily_months(flights: DataFrame, batch: DataFrame, path: str) -> list[int]:
    """Recompute the daily KPIs of every month present in ``batch`` from all rows of
    those months and overwrite just those partitions; returns the months rewritten.

    The month list is one row per calendar month, at most twelve values.
    """
    months = sorted(r.month for r in batch.select("month").distinct().collect()
                    if r.month is not None)
    if months:
        touched = flights.where(F.col("month").isin(months))
        write_daily_by_month(kpis.flights_daily(touched), path)
    return months


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def default_cutoff_micros(flights: DataFrame) -> int:
    """A cut-off, in microseconds since the epoch, that leaves the last 30 days of
    landings for the refresh batch."""
    latest = flights.agg(F.max(F.unix_micros("loaded_at")).alias("t")).first().t
    return int(latest or 0) - 30 * 86_400_000_000


def flights_daily_month_refresh(spark: SparkSession, root: str,
                                cutoff_micros: int | None = None) -> DataFrame:
    """Build the daily table from rows landed before the cut-off, refresh the months
    the later rows touch, and read the table back."""
    flights = tables.flights(spark, root)
    cutoff = cutoff_micros if cutoff_micros is not None else default_cutoff_micros(flights)
    path = new_work_dir(spark, "flights_daily")
    landed = F.unix_micros("loaded_at")
    before = flights.where(landed < F.lit(cutoff))
    write_daily_by_month(kpis.flights_daily(before), path)
    months = refresh_daily_months(flights, flights.where(landed >= F.lit(cutoff)), path)
    log.info("refreshed months %s after %s", months, cutoff)
    return read_daily(spark, path)


def flights_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every flight: a table of the rows landed before the cut-off,
    with the later ones merged in as a batch of corrections."""
    flights = tables.flights(spark, root)
    path = new_work_dir(spark, "current_flights")
    late = F.coalesce(F.unix_micros("loaded_at") >= default_cutoff_micros(flights), F.lit(False))
    upsert.merge_into_table(flights.where(~late), path)
    upsert.merge_into_table(flights.where(late), path)
    return upsert.read_current(spark, path, flights.schema)
