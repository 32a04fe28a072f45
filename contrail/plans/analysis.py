"""Runnable analysis queries over a folder of source tables.

Every function takes ``(spark, root)``, where ``root`` holds ``flights.parquet``,
``airlines.parquet``, ``airports.parquet`` and ``flight_files.parquet``, and returns a
lazy DataFrame. Nothing is collected; the caller decides where the result goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import gold as gold_ops
from contrail.operators import kpis, questions
from contrail.sources import tables


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return tables.flights(spark, root)


# Silver KPI tables -------------------------------------------------------------------

def flights_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily flight, delay and cancellation counts with mean delays."""
    return kpis.flights_daily(_flights(spark, root))


def flights_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per airline, years pooled."""
    return kpis.flights_monthly(_flights(spark, root))


def flights_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Departure KPIs per origin airport with the weather share of cause minutes."""
    return kpis.flights_by_airport(_flights(spark, root))


def airport_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Departure KPIs per origin airport and day."""
    return kpis.airport_daily_kpis(_flights(spark, root))


def kpi_partials_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable per-file, per-day KPI counts and sums."""
    return kpis.kpi_partials_by_file(_flights(spark, root))


def delay_cause_shares_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Delay minutes per cause and each cause's share, per airline."""
    return kpis.delay_cause_shares_by_airline(_flights(spark, root))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total flights per calendar month from the monthly KPI table."""
    return kpis.monthly_totals(kpis.flights_monthly(_flights(spark, root)))


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month change of the monthly totals."""
    return questions.month_over_month(monthly_totals(spark, root))


# Gold-based reports ------------------------------------------------------------------

def gold_view(spark: SparkSession, root: str) -> DataFrame:
    """The Gold rows as a query (no table written)."""
    return gold_ops.gold_flights(_flights(spark, root), tables.airlines(spark, root),
                                 tables.airports(spark, root))


def gold_name_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many Gold rows carry each looked-up name."""
    return gold_ops.name_coverage(gold_view(spark, root))


def kpi_rollup_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay by origin state and airline name,
    with subtotals."""
    return gold_ops.kpi_rollup_by_state(gold_view(spark, root))


# Questions ---------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every source table."""
    return questions.table_row_counts(
        {name: tables.read_table(spark, root, name) for name in tables.SOURCE_TABLES})


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest routes."""
    return questions.top_routes(_flights(spark, root), k=10)


def top_cancelling_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The five airlines with the highest cancelled percentage."""
    return questions.top_cancelling_airlines(_flights(spark, root), k=5)


def cancellations_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Flights per cancellation reason."""
    return questions.cancellations_by_reason(_flights(spark, root))


def avg_delay_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean positive departure delay of operated flights per month."""
    return questions.avg_delay_by_month(_flights(spark, root))


def top_weather_airports(spark: SparkSession, root: str) -> DataFrame:
    """The ten origins with the most weather-delay minutes."""
    return questions.top_weather_airports(_flights(spark, root), k=10)


def worst_delay_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's flights with its largest arrival delay."""
    return questions.worst_delay_per_airline(_flights(spark, root))


def first_departures(spark: SparkSession, root: str) -> DataFrame:
    """First five scheduled departures of every airport-day."""
    return questions.first_departures(_flights(spark, root), n=5)


def year_over_year_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Flights per year and month against the same month a year earlier."""
    return questions.year_over_year_monthly(_flights(spark, root))


def airline_route_share(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of every route it serves."""
    return questions.airline_route_share(_flights(spark, root))


def on_time_by_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality and cancellations by scheduled departure hour."""
    return questions.on_time_by_departure_hour(_flights(spark, root))


def cancellation_rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled share per day of week and reason."""
    return questions.cancellation_rate_by_weekday(_flights(spark, root))


def route_distance_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Routes reporting more than one distance."""
    return questions.route_distance_conflicts(_flights(spark, root))


def rolling_7day_on_time(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day on-time percentage per airline."""
    return questions.rolling_7day_on_time(_flights(spark, root))


def airport_delay_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days with average departure delay above 15 minutes."""
    return questions.airport_delay_streaks(airport_daily_kpis(spark, root), threshold=15.0)


def monthly_airline_rank(spark: SparkSession, root: str) -> DataFrame:
    """Airlines ranked by on-time percentage within each month of each year."""
    return questions.monthly_airline_rank(_flights(spark, root))


def diverted_flights_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Routes with diversions and their diverted share."""
    return questions.diverted_flights_by_route(_flights(spark, root))


def tail_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Legs, block minutes and airports per aircraft and day."""
    return questions.tail_daily_utilization(_flights(spark, root))


def delay_propagation_by_tail(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival carry-over into the next departure, per airline."""
    return questions.delay_propagation_by_tail(_flights(spark, root))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-landed and correction rows per flight month."""
    return questions.late_landing_report(_flights(spark, root))


def airline_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Yearly punctuality and cancellation scorecard per airline."""
    return questions.airline_scorecard(_flights(spark, root))


def taxi_out_by_origin_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest taxi-out per origin airport and scheduled departure hour."""
    return questions.taxi_out_by_origin_hour(_flights(spark, root))
