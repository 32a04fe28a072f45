"""Connections between an airline's flights at an airport, and those that delays broke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST, LONGEST = 30, 180
DAY = ["year", "month", "day"]

#: The columns of a flight that decide about its connections.
COLUMNS = [*DAY, "airline", "origin_airport", "destination_airport", "scheduled_departure", "scheduled_arrival",
           "departure_delay", "arrival_delay", "cancelled", "diverted"]


def minute_of_day(hhmm: str) -> Column:
    """A clock time written hhmm as minutes of the day."""
    return F.expr(f"{hhmm} div 100 * 60 + {hhmm} % 100")


def _stops(flown: DataFrame) -> DataFrame:
    """Two rows per flight: its landing, if that is on the day it leaves, and its departure."""
    arrival, departure = (minute_of_day(c).cast("int") for c in ("scheduled_arrival", "scheduled_departure"))
    stop = lambda lands, airport, planned, delay: F.struct(
        F.lit(lands).alias("lands"), airport.alias("airport"), planned.alias("planned"), F.col(delay).alias("delay"))
    return (flown.select("airline", *DAY, F.explode(F.array(
                stop(True, F.when(arrival > departure, F.col("destination_airport")), arrival, "arrival_delay"),
                stop(False, F.col("origin_airport"), departure, "departure_delay"))).alias("stop"))
            .select("airline", *DAY, "stop.*")
            .where("airport IS NOT NULL AND planned IS NOT NULL AND delay IS NOT NULL AND NOT isnan(delay)"))


def missed_connections(flights: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """Per airport and airline: ``connections``, ``missed`` and ``missed_share``.

    A flight connects to one of the same airline that leaves the airport ``shortest`` to
    ``longest`` minutes after its scheduled arrival on the same day. It is missed if the delays
    leave less than ``shortest``. Cancelled and diverted flights take no part, nor do those
    without a known delay. ``flights`` holds each flight once.

    Flights meet in slots of the day, so a hub's day spreads over many tasks. A slot is as long as
    the range of waiting times: each landing then belongs to two slots at most. Landings and
    departures are counted together, so that both sides of the join come from one shuffle. Those
    with the same times and delays meet as one row with a weight.
    """
    minutes = max(longest - shortest, 1)
    flown = flights.where("cancelled = 0 AND diverted = 0 AND airline IS NOT NULL")
    meeting = ["airport", "airline", *DAY, "slot"]
    slots = F.expr(f"CASE WHEN lands THEN sequence((planned + {shortest}) div {minutes}, (planned + {longest}) div {minutes}) "
                   f"ELSE array(planned div {minutes}) END")
    counts = (_stops(flown).withColumn("slot", F.explode(slots)).repartition(*meeting)
              .groupBy(*meeting, "planned", "delay")
              .agg(F.count_if("lands").alias("landings"), F.count_if(~F.col("lands")).alias("departures")))
    inbound = counts.where("landings > 0").drop("departures")
    outbound = counts.where("departures > 0").select(
        *meeting, F.col("planned").alias("leaves"), F.col("delay").alias("late"), "departures")
    gap = F.col("leaves") - F.col("planned")
    pairs = F.col("landings") * F.col("departures")
    return (inbound.join(outbound, meeting).where(gap.between(shortest, longest))
            .groupBy("airport", "airline")
            .agg(F.sum(pairs).alias("connections"),
                 F.sum(F.when(gap + F.col("late") - F.col("delay") < shortest, pairs).otherwise(0)).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))
