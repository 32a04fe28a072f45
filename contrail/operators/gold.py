"""Gold layer: every flight denormalized with airline and airport details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import BROADCAST_MAX_ROWS, lookup

GOLD_COLUMNS = [
    "year", "month", "day", "origin_airport", "origin_airport_name", "origin_city",
    "origin_state", "destination_airport", "destination_airport_name", "airline_name",
    "departure_delay", "arrival_delay", "cancelled", "cancellation_reason", "distance",
    "air_system_delay", "airline_delay", "weather_delay", "late_aircraft_delay",
    "security_delay",
]

NAME_COLUMNS = ["airline_name", "origin_airport_name", "destination_airport_name"]


def gold_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join each flight to its airline and to its origin and destination airports.

    Unmatched flights stay with NULL names. The airport list is joined twice under
    different projections: the origin carries name, city and state, the destination
    only its name. With the dimensions broadcast this is a single map-only stage over
    the fact table: no shuffle, and the hub airport's share of rows does not matter.
    """
    al = airlines.select(F.col("iata_code").alias("_al_code"),
                         F.col("airline").alias("airline_name"))
    origin = airports.select(F.col("iata_code").alias("_o_code"),
                             F.col("airport").alias("origin_airport_name"),
                             F.col("city").alias("origin_city"),
                             F.col("state").alias("origin_state"))
    dest = airports.select(F.col("iata_code").alias("_d_code"),
                           F.col("airport").alias("destination_airport_name"))
    f = flights.select(*[c for c in flights.columns if c in set(GOLD_COLUMNS) | {"airline"}])
    n_airports = airports.count()
    out = lookup(f, al, "airline", "_al_code", broadcast_max_rows)
    out = lookup(out, origin, "origin_airport", "_o_code", broadcast_max_rows, n_airports)
    out = lookup(out, dest, "destination_airport", "_d_code", broadcast_max_rows, n_airports)
    return out.select(*GOLD_COLUMNS)


def name_coverage(gold: DataFrame) -> DataFrame:
    """For each looked-up name column: rows with a name, rows without, and whether any
    row has one. One pass over the table."""
    aggs = []
    for c in NAME_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__nn"), F.count(F.lit(1)).alias(f"{c}__all")]
    row = gold.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__nn").alias("non_null"),
                 (F.col(f"{c}__all") - F.col(f"{c}__nn")).alias("missing"))
        for c in NAME_COLUMNS])).alias("s")).select("s.*")
    return stacked.withColumn("passed", F.col("non_null") > 0)


def kpi_rollup_by_state(gold: DataFrame) -> DataFrame:
    """Flights, cancellations and mean arrival delay by origin state and airline name,
    with state subtotals and a grand total (a ROLLUP; ``grouping_id`` tells the levels
    apart, so NULL states and names stay groups of their own)."""
    arr = F.nanvl(F.col("arrival_delay"), F.lit(None).cast("double"))
    g = (gold.rollup("origin_state", "airline_name")
         .agg(F.count(F.lit(1)).alias("flights"),
              F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
              F.avg(arr).alias("avg_arrival_delay"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "state_airline")
             .when(F.col("_gid") == 1, "state").otherwise("total"))
    return g.select(level.alias("level"), "origin_state", "airline_name", "flights",
                    "cancelled_flights", "avg_arrival_delay")
