"""Silver KPI tables: daily, monthly-by-airline and by-origin-airport operating figures.

Shared terms:

* nc - rows whose ``cancelled`` is not 1 (a NULL flag counts as not cancelled).
* total flights - rows with a non-NULL ``flight_number``.
* delayed - ``departure_delay > 0`` (cancelled rows included; NaN is never > 0).
* n_nc - nc rows with a non-NULL ``flight_number``.
* Averages divide a sum over nc (NULL and NaN adding 0) by n_nc, so a flown flight
  without a delay counts as 0 minutes. They are not SQL ``AVG``.

Each table is one ``groupBy().agg()`` of conditional aggregates: Spark computes partial
sums per task (map-side) and shuffles only one small buffer per group and task, so a
hot key (the hub airport, a busy day) never concentrates raw rows on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import (
    is_positive, kpi_ratio, not_cancelled, row_sum_zero_filled, zero_if_missing)
from contrail.schemas import CAUSE_COLUMNS


def _nc() -> Column:
    return not_cancelled("cancelled")


def sum_not_cancelled(c: str) -> Column:
    """Sum over nc rows, NULL and NaN as 0; 0.0 when there are none."""
    return F.coalesce(F.sum(F.when(_nc(), zero_if_missing(c)).otherwise(F.lit(0.0))),
                      F.lit(0.0))


def partial_counts() -> list[Column]:
    """The mergeable counts and sums behind every KPI table."""
    return [
        F.count("flight_number").alias("n_flights"),
        F.count_if(is_positive("departure_delay")).alias("n_delayed"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count_if(_nc() & F.col("flight_number").isNotNull()).alias("n_nc"),
    ]


def _drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def flights_daily(flights: DataFrame) -> DataFrame:
    """One row per (year, month, day): counts and mean departure and arrival delays."""
    keys = ["year", "month", "day"]
    g = (_drop_null_keys(flights, keys).groupBy(*keys)
         .agg(*partial_counts(),
              sum_not_cancelled("departure_delay").alias("s_dep"),
              sum_not_cancelled("arrival_delay").alias("s_arr")))
    return finalize_daily(g)


def finalize_daily(g: DataFrame) -> DataFrame:
    """Daily KPIs from merged counts and sums (``n_*``, ``s_dep``, ``s_arr``)."""
    return g.select(
        "year", "month", "day",
        F.col("n_flights").alias("total_flights"),
        F.col("n_delayed").alias("total_delayed"),
        F.col("n_cancelled").alias("total_cancelled"),
        kpi_ratio(F.col("s_dep"), F.col("n_nc")).alias("avg_departure_delay"),
        kpi_ratio(F.col("s_arr"), F.col("n_nc")).alias("avg_arrival_delay"),
    )


def flights_monthly(flights: DataFrame) -> DataFrame:
    """One row per (month, airline), years pooled: counts, mean arrival delay and the
    on-time percentage (arrival delay at most 15 minutes; NULL is not on time)."""
    keys = ["month", "airline"]
    on_time = _nc() & (F.col("arrival_delay") <= 15) & ~F.isnan("arrival_delay")
    g = (_drop_null_keys(flights, keys).groupBy(*keys)
         .agg(*partial_counts(),
              sum_not_cancelled("arrival_delay").alias("s_arr"),
              F.count_if(on_time).alias("n_on_time")))
    return g.select(
        "month", "airline",
        F.col("n_flights").alias("total_flights"),
        F.col("n_delayed").alias("total_delayed"),
        F.col("n_cancelled").alias("total_cancelled"),
        kpi_ratio(F.col("s_arr"), F.col("n_nc")).alias("avg_arrival_delay"),
        kpi_ratio(F.col("n_on_time"), F.col("n_nc"), percent=True).alias("on_time_pct"),
    )


def _airport_aggs() -> list[Column]:
    return [*partial_counts(),
            sum_not_cancelled("departure_delay").alias("s_dep"),
            sum_not_cancelled("weather_delay").alias("s_weather"),
            F.coalesce(F.sum(F.when(_nc(), row_sum_zero_filled(CAUSE_COLUMNS))), F.lit(0.0))
            .alias("s_causes")]


def _airport_select(keys: list[str]) -> list[Column]:
    return [*keys,
            F.col("n_flights").alias("total_departures"),
            F.col("n_delayed").alias("total_delayed"),
            F.col("n_cancelled").alias("total_cancelled"),
            kpi_ratio(F.col("s_dep"), F.col("n_nc")).alias("avg_departure_delay"),
            kpi_ratio(F.col("s_weather"), F.col("s_causes"), percent=True)
            .alias("pct_weather_delay")]


def flights_by_airport(flights: DataFrame) -> DataFrame:
    """One row per origin airport: departure counts, mean departure delay and the share
    of cause-attributed delay minutes that is due to weather."""
    keys = ["origin_airport"]
    g = _drop_null_keys(flights, keys).groupBy(*keys).agg(*_airport_aggs())
    return g.select(*_airport_select(keys))


def airport_daily_kpis(flights: DataFrame) -> DataFrame:
    """The airport table at daily grain: one row per (origin_airport, year, month, day)."""
    keys = ["origin_airport", "year", "month", "day"]
    g = _drop_null_keys(flights, keys).groupBy(*keys).agg(*_airport_aggs())
    return g.select(*_airport_select(keys))


def kpi_partials_by_file(flights: DataFrame) -> DataFrame:
    """Mergeable per-(source_file, day) counts and sums.

    Adding the rows of all files for a day and finishing with :func:`finalize_daily`
    gives :func:`flights_daily` exactly, so a new delivery only needs its own partials.
    """
    keys = ["source_file", "year", "month", "day"]
    g = (_drop_null_keys(flights, ["year", "month", "day"]).groupBy(*keys)
         .agg(*partial_counts(),
              sum_not_cancelled("departure_delay").alias("sum_departure_delay_nc"),
              sum_not_cancelled("arrival_delay").alias("sum_arrival_delay_nc")))
    return g.select(*keys, "n_flights", "n_delayed", "n_cancelled", "n_nc",
                    "sum_departure_delay_nc", "sum_arrival_delay_nc")


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Combine per-file partials into the daily KPI table."""
    g = partials.groupBy("year", "month", "day").agg(
        F.sum("n_flights").alias("n_flights"), F.sum("n_delayed").alias("n_delayed"),
        F.sum("n_cancelled").alias("n_cancelled"), F.sum("n_nc").alias("n_nc"),
        F.sum("sum_departure_delay_nc").alias("s_dep"),
        F.sum("sum_arrival_delay_nc").alias("s_arr"))
    return finalize_daily(g)


def delay_cause_shares_by_airline(flights: DataFrame) -> DataFrame:
    """Minutes of arrival delay per cause for each airline and each cause's share."""
    sums = [sum_not_cancelled(c).alias(f"s_{c}") for c in CAUSE_COLUMNS]
    g = flights.where(F.col("airline").isNotNull()).groupBy("airline").agg(*sums)
    total = F.lit(0.0)
    for c in CAUSE_COLUMNS:
        total = total + F.col(f"s_{c}")
    g = g.withColumn("total_cause_minutes", total)
    names = {"air_system_delay": "pct_air_system", "security_delay": "pct_security",
             "airline_delay": "pct_airline", "late_aircraft_delay": "pct_late_aircraft",
             "weather_delay": "pct_weather"}
    return g.select("airline", "total_cause_minutes", *[
        kpi_ratio(F.col(f"s_{c}"), F.col("total_cause_minutes"), percent=True).alias(names[c])
        for c in CAUSE_COLUMNS])


def monthly_totals(monthly: DataFrame) -> DataFrame:
    """Re-aggregate the monthly-by-airline table to one row per month."""
    return monthly.groupBy("month").agg(F.sum("total_flights").cast("long").alias("total_flights"))


# All three tables from one scan ------------------------------------------------------

_SET_KEYS = ["year", "month", "day", "airline", "origin_airport"]
# grouping_id bits follow _SET_KEYS, the first key being the highest bit; a set bit
# means the key is not part of the grouping set.
_DAILY_ID, _MONTHLY_ID, _AIRPORT_ID = 0b00011, 0b10101, 0b11110


def kpi_partials_all(flights: DataFrame) -> DataFrame:
    """Counts and sums for the daily, monthly-by-airline and by-airport tables in one
    aggregation over grouping sets: one scan of the facts, one shuffle of partials."""
    on_time = _nc() & (F.col("arrival_delay") <= 15) & ~F.isnan("arrival_delay")
    return flights.groupingSets(
        [["year", "month", "day"], ["month", "airline"], ["origin_airport"]],
        *_SET_KEYS).agg(
        *partial_counts(),
        sum_not_cancelled("departure_delay").alias("s_dep"),
        sum_not_cancelled("arrival_delay").alias("s_arr"),
        F.count_if(on_time).alias("n_on_time"),
        sum_not_cancelled("weather_delay").alias("s_weather"),
        F.coalesce(F.sum(F.when(_nc(), row_sum_zero_filled(CAUSE_COLUMNS))), F.lit(0.0))
        .alias("s_causes"),
        F.grouping_id().alias("_gid"))


def kpi_tables_from_partials(partials: DataFrame) -> dict[str, DataFrame]:
    """Split the grouping-set partials into the three finished KPI tables."""
    daily = _drop_null_keys(partials.where(F.col("_gid") == _DAILY_ID), ["year", "month", "day"])
    monthly = _drop_null_keys(partials.where(F.col("_gid") == _MONTHLY_ID), ["month", "airline"])
    airport = _drop_null_keys(partials.where(F.col("_gid") == _AIRPORT_ID), ["origin_airport"])
    return {
        "flights_daily": finalize_daily(daily),
        "flights_monthly": monthly.select(
            "month", "airline",
            F.col("n_flights").alias("total_flights"),
            F.col("n_delayed").alias("total_delayed"),
            F.col("n_cancelled").alias("total_cancelled"),
            kpi_ratio(F.col("s_arr"), F.col("n_nc")).alias("avg_arrival_delay"),
            kpi_ratio(F.col("n_on_time"), F.col("n_nc"), percent=True).alias("on_time_pct")),
        "flights_by_airport": airport.select(*_airport_select(["origin_airport"])),
    }
