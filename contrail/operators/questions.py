"""Analysis questions over the flights table: rankings, shares, windows and reports.

Rankings use ``orderBy(...).limit(k)``, which Spark runs as a per-task top-k followed by
a merge of at most k rows per task. Per-group "first n" filters keep a literal bound on
``row_number`` so Spark applies its partial window group limit before the shuffle.
Where a window would only pick a group's maximum, a grouped maximum joined back is used
instead, so a carrier holding a large share of all rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import (
    at_most, exact_pct_half_up, flight_date, is_positive, kpi_ratio, kpi_ratio_or_null,
    month_start, nan_to_null, not_cancelled, round_decimal_half_up)
from contrail.operators.joins import materialize_small


def _nulls_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directional routes by row count; ties by origin, destination."""
    g = (flights.groupBy("origin_airport", "destination_airport")
         .agg(F.count(F.lit(1)).alias("total_flights")))
    return (g.orderBy(F.col("total_flights").desc(),
                      *_nulls_last("origin_airport", "destination_airport"))
            .limit(k))


def top_cancelling_airlines(flights: DataFrame, k: int = 5) -> DataFrame:
    """The k airlines (NULL is a group) with the highest cancelled percentage."""
    g = (flights.groupBy("airline")
         .agg(F.count(F.lit(1)).alias("total_flights"),
              F.coalesce(F.sum("cancelled"), F.lit(0)).cast("long").alias("total_cancelled")))
    g = g.withColumn("pct_cancelled", exact_pct_half_up("total_cancelled", "total_flights"))
    return g.orderBy(F.col("pct_cancelled").desc(), F.col("airline").asc_nulls_last()).limit(k)


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Rows per non-NULL cancellation reason, whatever the cancelled flag says."""
    return (flights.where(F.col("cancellation_reason").isNotNull())
            .groupBy("cancellation_reason").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("total").desc(), "cancellation_reason"))


def avg_delay_by_month(flights: DataFrame) -> DataFrame:
    """Mean positive departure delay of operated flights (cancelled = 0) per month, years
    pooled; the exact decimal mean rounded half away from zero."""
    dep = F.col("departure_delay")
    rows = flights.where((F.col("cancelled") == 0) & is_positive(dep))
    g = rows.groupBy("month").agg(F.avg(dep.cast("decimal(38,10)")).alias("m"))
    return g.select("month", round_decimal_half_up(F.col("m")).alias("avg_departure_delay")) \
        .orderBy("month")


def top_weather_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k origins with the most minutes of (non-NULL, non-NaN) weather delay."""
    w = nan_to_null("weather_delay")
    g = (flights.where(w.isNotNull()).groupBy("origin_airport")
         .agg(F.sum(w).alias("total_weather_delay")))
    return (g.orderBy(F.col("total_weather_delay").desc(),
                      F.col("origin_airport").asc_nulls_last()).limit(k))


def worst_delay_per_airline(flights: DataFrame) -> DataFrame:
    """Every row of rank 1 per airline by arrival delay, descending with NULL/NaN last.

    Equivalent to ``rank() OVER (PARTITION BY airline ORDER BY arrival_delay DESC NULLS
    LAST) = 1``: a row is kept when its delay equals the airline's maximum, or when the
    airline has no delay at all (then every row ties at rank 1). Computed as a grouped
    maximum (partial per task, one small row per airline shuffled) joined back.
    """
    arr = nan_to_null("arrival_delay")
    f = flights.select("airline", "flight_number", "origin_airport", "destination_airport",
                       arr.alias("arrival_delay"))
    best = f.groupBy("airline").agg(F.max("arrival_delay").alias("_max"))
    best = materialize_small(best.withColumnRenamed("airline", "_airline"))
    j = f.join(best, f["airline"].eqNullSafe(best["_airline"]), "inner")
    return j.where(F.col("arrival_delay").eqNullSafe(F.col("_max"))).select(
        "airline", "flight_number", "origin_airport", "destination_airport", "arrival_delay")


def first_departures(flights: DataFrame, n: int = 5) -> DataFrame:
    """The first n scheduled departures of each (year, month, day, origin_airport)."""
    keys = ["year", "month", "day", "origin_airport"]
    w = Window.partitionBy(*keys).orderBy(
        *_nulls_last("scheduled_departure", "flight_number", "airline", "destination_airport"))
    f = flights.select(*keys, "flight_number", "airline", "destination_airport",
                       "scheduled_departure")
    ranked = f.withColumn("rn", F.row_number().over(w))
    return ranked.where(F.col("rn") <= F.lit(int(n))).select(
        *keys, "rn", "flight_number", "airline", "destination_airport", "scheduled_departure")


def month_over_month(totals: DataFrame) -> DataFrame:
    """Change from the previous month present (gaps not filled), absolute and percent.

    ``totals`` has one row per month (at most 12), so a single ordered window is fine.
    """
    w = Window.orderBy("month")
    t = totals.withColumn("_prev", F.lag("total_flights").over(w))
    t = t.withColumn("diff_abs", (F.col("total_flights") - F.col("_prev")).cast("long"))
    return t.select("month", "total_flights", "diff_abs",
                    exact_pct_half_up("diff_abs", "_prev").alias("pct_change"))


def counted_flights(flights: DataFrame) -> DataFrame:
    """Rows the monthly KPI table counts: non-NULL flight_number and airline."""
    return flights.where(F.col("flight_number").isNotNull() & F.col("airline").isNotNull())


def year_over_year_monthly(flights: DataFrame) -> DataFrame:
    """Flights per (year, month) against the same month a year earlier.

    One scan and one aggregation; the prior year comes from the previous row of the
    same calendar month (a window over a handful of rows per month), used only when
    that row is exactly one year earlier.
    """
    g = (counted_flights(flights).groupBy("year", "month")
         .agg(F.count(F.lit(1)).alias("total_flights")))
    w = Window.partitionBy("month").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1,
                   F.lag("total_flights").over(w))
    g = g.withColumn("prior_year_flights", prior)
    return g.select("year", "month", "total_flights", "prior_year_flights",
                    exact_pct_half_up("total_flights - prior_year_flights",
                                      "prior_year_flights").alias("yoy_pct"))


def airline_route_share(flights: DataFrame) -> DataFrame:
    """Each airline's share of the flights on every directional route it serves."""
    f = flights.where(F.col("origin_airport").isNotNull()
                      & F.col("destination_airport").isNotNull()
                      & F.col("airline").isNotNull())
    g = (f.groupBy("origin_airport", "destination_airport", "airline")
         .agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("origin_airport", "destination_airport")
    g = g.withColumn("route_flights", F.sum("flights").over(w).cast("long"))
    return g.withColumn("share_pct", exact_pct_half_up("flights", "route_flights"))


def on_time_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Punctuality and cancellations by scheduled departure hour (hhmm div 100)."""
    operated = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    f = flights.where(F.col("scheduled_departure").isNotNull()).withColumn(
        "hour", F.floor(F.col("scheduled_departure") / 100).cast("int"))
    g = f.groupBy("hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
        F.count_if(operated).alias("operated"),
        F.count_if(operated & at_most("arrival_delay", 15)).alias("on_time"),
        F.avg(F.when(operated, nan_to_null("departure_delay"))).alias("avg_departure_delay"))
    return g.select("hour", "flights", "cancelled_flights", "operated", "on_time",
                    kpi_ratio_or_null(F.col("on_time"), F.col("operated"), percent=True)
                    .alias("on_time_pct"), "avg_departure_delay")


def cancellation_rate_by_weekday(flights: DataFrame) -> DataFrame:
    """Share of flights cancelled per day of week, per reason and over all reasons.

    One scan and one aggregation to (weekday, reason of cancelled rows) partials; the
    weekday totals are a window over those few rows, and each weekday's first partial
    row also emits the 'ALL' row.
    """
    cancelled = F.col("cancelled") == 1
    p = flights.groupBy("day_of_week", F.when(cancelled, F.col("cancellation_reason"))
                        .alias("_reason")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(cancelled).alias("_c"))
    day = Window.partitionBy("day_of_week")
    p = p.select("*", F.sum("_n").over(day).alias("_flights"),
                 F.sum("_c").over(day).alias("_all"),
                 F.row_number().over(day.orderBy(F.col("_reason").asc_nulls_first()))
                 .alias("_rn"))
    rows = p.select("day_of_week", F.explode(F.array(
        F.struct(F.when(F.col("_rn") == 1, F.lit("ALL")).alias("reason"),
                 F.col("_all").alias("cancelled_flights")),
        F.struct(F.col("_reason").alias("reason"), F.col("_c").alias("cancelled_flights")))
    ).alias("r"), "_flights").where(F.col("r.reason").isNotNull())
    out = rows.select("day_of_week", F.col("r.reason").alias("reason"),
                      F.col("_flights").cast("long").alias("flights"),
                      F.col("r.cancelled_flights").cast("long").alias("cancelled_flights"))
    return out.withColumn("pct", exact_pct_half_up("cancelled_flights", "flights"))


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Routes whose flights report two or more distinct distances."""
    d = nan_to_null("distance")
    f = flights.where(F.col("origin_airport").isNotNull()
                      & F.col("destination_airport").isNotNull() & d.isNotNull())
    per_value = (f.groupBy("origin_airport", "destination_airport", d.alias("distance"))
                 .agg(F.count(F.lit(1)).alias("_cnt")))
    g = per_value.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("n_distances"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        # Most frequent value; among equal counts the smallest distance wins.
        F.max(F.struct(F.col("_cnt"), (-F.col("distance")).alias("_neg"))).alias("_mode"),
        F.sum("_cnt").alias("_rows"))
    g = g.where(F.col("n_distances") >= 2)
    return g.select("origin_airport", "destination_airport", "n_distances", "min_distance",
                    "max_distance", (-F.col("_mode._neg")).alias("modal_distance"),
                    (F.col("_rows") - F.col("_mode._cnt")).cast("long").alias("rows_off_mode"))


def rolling_7day_on_time(flights: DataFrame) -> DataFrame:
    """Each airline's on-time percentage over the trailing seven calendar days.

    Flights are first reduced to one row per (airline, day); the range window then runs
    over at most a few thousand rows per airline.
    """
    operated = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    daily = (flights.where(F.col("airline").isNotNull())
             .groupBy("airline", flight_date().alias("flight_date"))
             .agg(F.count_if(operated).alias("_op"),
                  F.count_if(operated & at_most("arrival_delay", 15)).alias("_ot")))
    daily = daily.where(F.col("flight_date").isNotNull()) \
        .withColumn("_d", F.unix_date("flight_date"))
    w = Window.partitionBy("airline").orderBy("_d").rangeBetween(-6, 0)
    out = daily.select("airline", "flight_date",
                       F.sum("_op").over(w).cast("long").alias("operated_7d"),
                       F.sum("_ot").over(w).cast("long").alias("on_time_7d"))
    return out.withColumn("on_time_pct_7d", kpi_ratio_or_null(
        F.col("on_time_7d"), F.col("operated_7d"), percent=True))


def airport_delay_streaks(airport_daily: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Maximal runs of consecutive calendar days with average departure delay above
    ``threshold`` per airport (gaps and islands over the daily airport table)."""
    bad = (airport_daily.where(F.col("avg_departure_delay") > threshold)
           .withColumn("_date", flight_date()).where(F.col("_date").isNotNull()))
    w = Window.partitionBy("origin_airport").orderBy("_date")
    bad = bad.withColumn("_grp", F.unix_date("_date") - F.row_number().over(w))
    g = bad.groupBy("origin_airport", "_grp").agg(
        F.min("_date").alias("start_date"), F.max("_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("avg_departure_delay").alias("worst_delay"))
    return g.select("origin_airport", "start_date", "end_date", "days", "worst_delay")


def monthly_airline_rank(flights: DataFrame) -> DataFrame:
    """Dense rank of airlines by on-time percentage within each (year, month)."""
    nc = not_cancelled("cancelled")
    on_time = nc & at_most("arrival_delay", 15)
    g = (flights.where(F.col("airline").isNotNull())
         .groupBy("year", "month", "airline")
         .agg(F.count_if(nc & F.col("flight_number").isNotNull()).alias("_n_nc"),
              F.count_if(on_time).alias("_on_time")))
    g = g.withColumn("on_time_pct", kpi_ratio(F.col("_on_time"), F.col("_n_nc"), percent=True))
    w = Window.partitionBy("year", "month").orderBy(F.col("on_time_pct").desc())
    return g.select("year", "month", "airline", "on_time_pct",
                    F.dense_rank().over(w).cast("int").alias("rank"))


def diverted_flights_by_route(flights: DataFrame) -> DataFrame:
    """Routes with at least one diversion: flights, diversions and their share."""
    f = flights.where(F.col("origin_airport").isNotNull()
                      & F.col("destination_airport").isNotNull())
    g = f.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("diverted") == 1).alias("diverted_flights"))
    g = g.where(F.col("diverted_flights") > 0)
    return g.withColumn("pct_diverted", exact_pct_half_up("diverted_flights", "flights"))


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Columns that tell exact copies apart without carrying every column: the pattern
    of NULLs over all columns plus two independent hashes (xxHash64 and Murmur3) of all
    values. Two different rows agree on all three with probability about 2^-96."""
    mask = F.lit(0).cast("long")
    for i, c in enumerate(df.columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    cols = [F.col(c) for c in df.columns]
    return [mask.alias("_nulls"), F.xxhash64(*cols).alias("_xx"), F.hash(*cols).alias("_mm")]


def _by_tail_day(flights: DataFrame, needed: list[str]) -> DataFrame:
    """Operated rows with a tail number and their ``flight_date``, exact copies
    collapsed. Only the ``needed`` columns and a row fingerprint are carried. The
    de-duplication combines copies inside each task before its shuffle, so even a row
    re-delivered a huge number of times never reaches one task in bulk; the later
    per-aircraft-day steps shuffle distinct rows only."""
    f = flights.where(F.col("tail_number").isNotNull() & (F.col("cancelled") == 0))
    slim = f.select("tail_number", flight_date().alias("flight_date"),
                    *[c for c in needed if c != "tail_number"], *row_fingerprint(flights))
    return slim.dropDuplicates().drop("_nulls", "_xx", "_mm")


def tail_daily_utilization(flights: DataFrame) -> DataFrame:
    """Legs, block minutes, airports touched and first departure per aircraft-day."""
    f = _by_tail_day(flights, ["elapsed_time", "origin_airport", "destination_airport",
                               "scheduled_departure"])
    g = f.groupBy("tail_number", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum(nan_to_null("elapsed_time")), F.lit(0.0)).alias("block_minutes"),
        F.size(F.array_union(F.collect_set("origin_airport"),
                             F.collect_set("destination_airport"))).cast("long")
        .alias("airports"),
        F.min("scheduled_departure").alias("first_departure"))
    return g.select("tail_number", "flight_date", "legs", "block_minutes", "airports",
                    "first_departure")


def delay_propagation_by_tail(flights: DataFrame, late: float = 15.0) -> DataFrame:
    """How an aircraft's late arrival carries into its next departure the same day."""
    f = _by_tail_day(flights.where(F.col("airline").isNotNull()
                                   & F.col("scheduled_departure").isNotNull()),
                     ["airline", "scheduled_departure", "arrival_delay", "departure_delay"])
    day = ["tail_number", "flight_date"]
    same_slot = Window.partitionBy(*day, "scheduled_departure")
    f = f.withColumn("_dup", F.count(F.lit(1)).over(same_slot)).where(F.col("_dup") == 1)
    w = Window.partitionBy(*day).orderBy("scheduled_departure")
    f = f.withColumn("_prev_arr", F.lag(nan_to_null("arrival_delay")).over(w))
    pairs = f.where(F.col("_prev_arr").isNotNull()
                    & nan_to_null("departure_delay").isNotNull())
    prev_late = F.col("_prev_arr") >= late
    g = pairs.groupBy("airline").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(prev_late).alias("late_pairs"),
        F.count_if(prev_late & (F.col("departure_delay") >= late)).alias("late_after_late"),
        F.corr("_prev_arr", "departure_delay").alias("_corr"))
    return g.select("airline", "pairs", "late_pairs", "late_after_late",
                    kpi_ratio_or_null(F.col("late_after_late"), F.col("late_pairs"),
                                      percent=True).alias("pct_propagated"),
                    F.when(~F.isnan("_corr"), F.col("_corr")).alias("correlation"))


def late_landing_report(flights: DataFrame, late_days: float = 30.0) -> DataFrame:
    """Per flight month: rows, rows landed more than ``late_days`` after the month
    ended, correction rows, the largest lag and the last landing time."""
    month_end_day = F.unix_date(F.add_months(month_start(), 1))
    lag_days = ((F.unix_micros("loaded_at") - month_end_day.cast("long") * 86_400_000_000)
                / 86_400_000_000.0)
    f = flights.select("year", "month", "loaded_at", "source_file", lag_days.alias("_lag"))
    return f.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > late_days).alias("late_rows"),
        F.count_if(F.col("source_file").endswith("_fix.csv")).alias("correction_rows"),
        F.max("_lag").alias("max_lag_days"),
        F.max("loaded_at").alias("last_loaded_at"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its full row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def airline_scorecard(flights: DataFrame) -> DataFrame:
    """Yearly punctuality scorecard per airline: flights, cancellations and their
    percentage, operated flights (not cancelled, not diverted), the on-time percentage
    of operated flights (arrival delay at most 15 minutes) and their mean arrival delay.
    Percentages and the mean are rounded to 2 places, halves away from zero."""
    operated = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    arr = nan_to_null("arrival_delay")
    f = flights.where(F.col("airline").isNotNull() & F.col("year").isNotNull())
    g = f.groupBy("airline", "year").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
        F.count_if(operated).alias("operated"),
        F.count_if(operated & at_most("arrival_delay", 15)).alias("on_time"),
        F.avg(F.when(operated, arr).cast("decimal(38,10)")).alias("_avg"))
    return g.select("airline", "year", "flights", "cancelled_flights",
                    exact_pct_half_up("cancelled_flights", "flights").alias("cancelled_pct"),
                    "operated", "on_time",
                    exact_pct_half_up("on_time", "operated").alias("on_time_pct"),
                    round_decimal_half_up(F.col("_avg")).alias("avg_arrival_delay"))


def taxi_out_by_origin_hour(flights: DataFrame) -> DataFrame:
    """Ground congestion through the day: per origin airport and scheduled departure hour
    (hhmm div 100), operated departures (cancelled = 0), how many report a taxi-out time,
    their mean taxi-out (exact decimal mean, 2 places, halves away from zero) and the
    longest one."""
    taxi = nan_to_null("taxi_out")
    f = flights.where(F.col("origin_airport").isNotNull()
                      & F.col("scheduled_departure").isNotNull() & (F.col("cancelled") == 0))
    g = f.groupBy("origin_airport",
                  F.floor(F.col("scheduled_departure") / 100).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(taxi).alias("with_taxi_out"),
        F.avg(taxi.cast("decimal(38,10)")).alias("_avg"),
        F.max(taxi).alias("max_taxi_out"))
    return g.select("origin_airport", "hour", "departures", "with_taxi_out",
                    round_decimal_half_up(F.col("_avg")).alias("avg_taxi_out"), "max_taxi_out")
