"""Predicting a flight's arrival delay when it leaves the gate.

A line through the departure delay, plus how much later or earlier than it a route, an airport
or an airline usually arrives. A route with few flights leans on its airport, and that on the
network. What was learnt is a small table, which new flights are joined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import nan_to_null
from contrail.operators.connections import minute_of_day
from contrail.operators.joins import materialize_small

#: So many flights weigh as much as what the next larger group says.
PRIOR_FLIGHTS = 20
ROUTE = ["origin_airport", "destination_airport"]


def delay_at_departure() -> Column:
    """Minutes late at the gate: as reported, or else from the clock; NULL if neither is known."""
    left = nan_to_null("departure_time")
    clock = F.floor(left / 100) * 60 + left % 100 - minute_of_day("scheduled_departure")
    # Up to two hours early; beyond that the flight left after midnight.
    return F.coalesce(nan_to_null("departure_delay"), F.pmod(clock + 120, F.lit(1440)) - 120)


def known_arrivals(flights: DataFrame) -> DataFrame:
    """Flights that arrived where they should, with a known delay."""
    return flights.where("cancelled = 0 AND diverted = 0").where(nan_to_null("arrival_delay").isNotNull())


def learn(flights: DataFrame) -> DataFrame:
    """Learn from flights with known arrivals: rows of ``origin_airport``, ``destination_airport``
    (NULL where a row stands for all), ``slope``, ``base``, ``effect`` and ``average``.

    The row without airports holds the line and the mean delay; the others add to it.
    """
    known = flights.select(*ROUTE, F.col("arrival_delay").alias("y"), delay_at_departure().alias("x"))
    line = known.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("base"), F.avg("y").alias("average")).first()
    slope, base, average = line.slope or 0.0, line.base if line.base is not None else line.average or 0.0, line.average or 0.0
    rest = (known.where("x IS NOT NULL").groupBy(*ROUTE)
            .agg(F.sum(F.col("y") - slope * F.col("x") - base).alias("rest"), F.count(F.lit(1)).alias("n")))
    shrunk = lambda prior: (F.sum("rest") + PRIOR_FLIGHTS * prior) / (F.sum("n") + PRIOR_FLIGHTS)
    airports = rest.where("origin_airport IS NOT NULL").groupBy("origin_airport").agg(shrunk(F.lit(0.0)).alias("effect"))
    routes = (rest.join(airports, "origin_airport").where("destination_airport IS NOT NULL")
              .groupBy(*ROUTE).agg(shrunk(F.first("effect")).alias("effect")))
    whole = flights.sparkSession.range(1).select(F.lit(None).cast("string").alias("origin_airport"), F.lit(0.0).alias("effect"))
    return (routes.unionByName(airports, allowMissingColumns=True).unionByName(whole, allowMissingColumns=True)
            .withColumns({"slope": F.lit(slope), "base": F.lit(base), "average": F.lit(average)}))


def predict(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_delay`` and ``average_delay``. Every flight gets a number, whatever it lacks."""
    line = model.where("origin_airport IS NULL").first()
    airport = materialize_small(model.where("origin_airport IS NOT NULL AND destination_airport IS NULL")
                                .select("origin_airport", F.col("effect").alias("_airport")))
    route = materialize_small(model.where("destination_airport IS NOT NULL").select(*ROUTE, F.col("effect").alias("_route")))
    late = delay_at_departure()
    effect = F.coalesce("_route", "_airport", F.lit(0.0))
    return (flights.join(airport, "origin_airport", "left").join(route, ROUTE, "left")
            .withColumn("predicted_delay", F.when(late.isNotNull(), line.slope * late + line.base + effect).otherwise(line.average))
            .withColumn("average_delay", F.lit(line.average)).drop("_airport", "_route"))
