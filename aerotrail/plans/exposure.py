"""Who an infection could have reached, flight by flight.

A passenger who was exposed on one day passes the infection on from the next
day. A flight either carries someone infectious or it doesn't, so every flight
spreads once at most: each step takes the flights that the newly exposed boarded
later, exposes everyone aboard them, and goes on with those whose earliest day
moved forward. There are as many steps as the longest chain of flights has
links, whatever the number of days, and only flights not yet reached are read on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.functions.dates import flight_day
from aerotrail.session import checkpoint_root

PLACEHOLDER = 3000000000


def passengers_aboard(flights: DataFrame, placeholder: int = PLACEHOLDER) -> DataFrame:
    """Distinct ``passengerId``, ``flightId``, ``date`` and ``day``, without the shared placeholder passenger."""
    known = F.col("passengerId").isNotNull() & (F.col("passengerId") != placeholder) & F.col("flightId").isNotNull()
    aboard = flights.where(known).select("passengerId", "flightId", "date").distinct()
    return aboard.withColumn("day", flight_day("date")).where(F.col("day").isNotNull())


def exposure_trace(flights: DataFrame, source: int | None = None, placeholder: int = PLACEHOLDER) -> DataFrame:
    """``passengerId`` and ``exposed_on``, the earliest day, of everyone whom ``source`` could have infected.

    ``source`` is infectious on all of its flights; by default it is the smallest
    id aboard any. It has no row itself.
    """
    checkpoint_root(flights.sparkSession)
    aboard = passengers_aboard(flights, placeholder).checkpoint()
    if source is None:
        source = aboard.agg(F.min("passengerId")).first()[0]
    others = aboard.where(F.col("passengerId") != F.lit(source))
    flight = ["flightId", "date"]
    reached = aboard.where(F.col("passengerId") == F.lit(source)).select(*flight).distinct().checkpoint()
    spreading, exposed = reached, None
    while not spreading.isEmpty():
        met = others.join(spreading, flight, "left_semi").groupBy("passengerId").agg(F.min("day").alias("met_on"))
        if exposed is None:
            exposed = met.withColumnRenamed("met_on", "exposed_on").withColumn("moved", F.lit(True)).checkpoint()
        else:
            earlier = F.col("exposed_on").isNull() | (F.col("met_on") < F.col("exposed_on"))
            exposed = (
                exposed.drop("moved")
                .join(met, "passengerId", "full")
                .select("passengerId", F.least("exposed_on", "met_on").alias("exposed_on"), F.coalesce(earlier, F.lit(False)).alias("moved"))
                .checkpoint()
            )
        carriers = exposed.where("moved").select("passengerId", "exposed_on")
        boarded = others.join(carriers, "passengerId").where(F.col("day") > F.col("exposed_on")).select(*flight).distinct()
        spreading = boarded.join(reached, flight, "left_anti").checkpoint()
        reached = reached.union(spreading)
    if exposed is None:
        return others.select("passengerId", F.col("day").alias("exposed_on")).limit(0)
    return exposed.select("passengerId", "exposed_on")
