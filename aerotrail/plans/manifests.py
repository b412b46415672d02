"""Passenger lists: everyone aboard each flight, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.functions.dates import flight_day
from aerotrail.operators.shares import deal


def flight_manifests(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """One row per flight number and day with its passengers in order of id, last and first name.

    A passenger has an entry for each distinct name on file, or one with null names,
    and ``seats`` tells how many records the passenger has on the flight. Records
    are counted before names are looked up, so the shared placeholder passenger
    meets the name table once a flight.
    """
    records = (
        flights.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull() & F.col("date").isNotNull())
        .select("flightId", flight_day("date").alias("day"), "passengerId", "seq")
        .where(F.col("day").isNotNull())
    )
    aboard = (
        deal(records, flights.count(), "flightId", "day", "passengerId")
        .distinct()
        .groupBy("flightId", "day", "passengerId")
        .agg(F.count(F.lit(1)).alias("seats"))
    )
    names = passengers.select("passengerId", "lastName", "firstName").distinct()
    entry = F.struct("passengerId", "lastName", "firstName", "seats")
    entries = aboard.join(names, "passengerId", "left").groupBy("flightId", "day").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return entries.select(
        "flightId",
        "day",
        F.size(F.array_distinct("entries.passengerId")).cast("long").alias("passengers"),
        F.transform("entries", lambda e: F.struct(*(e[c].alias(c) for c in ("passengerId", "firstName", "lastName", "seats")))).alias("manifest"),
    )
