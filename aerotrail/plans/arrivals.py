"""The log's figures as they stood at earlier times, as records reach it late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrail.functions.dates import flight_day, utc_date
from aerotrail.plans.quality import dedup_flight_log


def last_month(flights: DataFrame) -> dt.date | None:
    """The first day of the month in which the log's latest record arrived."""
    return flights.agg(F.trunc(utc_date(F.max("received_at")), "month")).first()[0]


def monthly_figures_as_known(flights: DataFrame) -> DataFrame:
    """Each month's records and distinct flights as known at every month end since.

    A flight counts from the month end that follows its first record's arrival,
    so the log shrinks to one small row per flight month and month of arrival
    before the running totals.
    """
    days = F.to_date(F.date_trunc("month", flight_day("date")))
    end = F.lit(last_month(flights)).cast("date")
    records = (
        dedup_flight_log(flights)
        .where(F.col("flightId").isNotNull())
        .select("flightId", "date", days.alias("of"), F.to_date(F.date_trunc("month", utc_date("received_at"))).alias("arrived"))
        .where(F.col("of").isNotNull())
    )
    by_flight = records.groupBy("flightId", "date", "of", "arrived").agg(F.count(F.lit(1)).alias("records"))
    firsts = by_flight.groupBy("flightId", "date", "of").agg(
        F.min("arrived").alias("first"), F.collect_list(F.struct("arrived", "records")).alias("parts")
    )  # a flight's parts are at most the log's months
    counted = (
        firsts.select("of", "first", F.explode("parts").alias("p"))
        .groupBy("of", F.greatest("of", "p.arrived").alias("known"))
        .agg(
            F.sum("p.records").alias("records"),
            F.sum((F.col("first") == F.col("p.arrived")).cast("long")).alias("flights"),
        )
    )
    grid = (
        counted.select("of")
        .distinct()
        .where(F.col("of") <= end)
        .select("of", F.explode(F.sequence(F.col("of"), end, F.expr("interval 1 month"))).alias("known"))
    )
    so_far = Window.partitionBy("of").orderBy("known")

    def total(column: str):
        return F.sum(F.coalesce(column, F.lit(0))).over(so_far).alias(column)

    return grid.join(counted, ["of", "known"], "left").select(
        F.year("of").alias("year"), F.month("of").alias("month"), F.last_day("known").alias("known_by"), total("records"), total("flights")
    )
