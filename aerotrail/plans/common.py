"""Projections of the flight log that several analyses start from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrail.functions.dates import flight_day


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_between(start: dt.date | str, end: dt.date | str, date_col: str = "date") -> Column:
    """Rows whose day lies in [start, end], inclusive.

    Besides the exact test on the parsed day, it adds a plain range test on the
    text. A text with a day in range sorts between ``start`` and the 31st of
    ``end``'s month, because a day past a month's end only moves back within
    that month. The text test is a necessary condition, so it never drops a
    row, but unlike the parsed day it reaches the parquet scan and skips row
    groups outside the range.
    """
    start, end = as_date(start), as_date(end)
    upper = f"{end.year:04d}-{end.month:02d}-31"
    day = flight_day(date_col)
    return (
        (F.col(date_col) >= F.lit(start.isoformat()))
        & (F.col(date_col) <= F.lit(upper))
        & day.between(F.lit(start), F.lit(end))
    )


def dated_flights(flights: DataFrame) -> DataFrame:
    """Distinct flights: (flightId, date text) with a non-null flightId and a day.

    Two texts naming one day are two flights. The distinct is a hash aggregate
    with a map-side partial step, so repeated rows of a busy flight collapse
    before the shuffle, and the date rule then runs once per distinct flight
    instead of once per row.
    """
    return (
        flights.select("flightId", "date")
        .where(F.col("flightId").isNotNull() & F.col("date").isNotNull())
        .distinct()
        .withColumn("day", flight_day("date"))
        .where(F.col("day").isNotNull())
    )


def flown_rows(flights: DataFrame) -> DataFrame:
    """Rows with a non-null passengerId and flightId and a day, with year and month."""
    return (
        flights.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull())
        .withColumn("day", flight_day("date"))
        .where(F.col("day").isNotNull())
        .withColumn("year", F.year("day"))
        .withColumn("month", F.month("day"))
    )


def sorted_result(df: DataFrame, *order) -> DataFrame:
    """``df`` sorted for output, without running its last aggregate twice.

    A global sort samples its input to choose range bounds, and the sample
    runs the input's whole stage; when that stage is an expensive aggregate it
    would run twice. A round-robin shuffle first materialises the rows, so
    the sample reads shuffle output instead.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions).orderBy(*order)
