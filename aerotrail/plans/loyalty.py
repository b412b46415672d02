"""How many different passengers fly over several months, and who comes back.

Both analyses start from one row per passenger and month flown, which the log
shrinks to before its first shuffle. A passenger has at most as many such rows
as the calendar has months, so windows per passenger stay short, the shared
placeholder passenger's included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrail.plans.common import as_date, flown_rows


def passenger_months(flights: DataFrame) -> DataFrame:
    """Each passenger's months (first days) with a flight."""
    return flown_rows(flights).select("passengerId", F.trunc("day", "month").alias("month")).distinct()


def month_summary(flights: DataFrame) -> DataFrame:
    """Passengers per month flown and the month they flew in before it, null for their first.

    In a range of months, a passenger has exactly one month whose predecessor
    lies before the range. Adding those up counts everyone once, so these few
    rows, at most one for every two months, answer any range exactly.
    """
    in_order = Window.partitionBy("passengerId").orderBy("month")
    return (
        passenger_months(flights)
        .withColumn("previous", F.lag("month").over(in_order))
        .groupBy("previous", "month")
        .agg(F.count(F.lit(1)).alias("passengers"))
    )


def passengers_between(summary: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row: the different passengers who flew from ``first``'s month to ``last``'s."""
    start, end = as_date(first).replace(day=1), as_date(last).replace(day=1)
    new_in_range = F.col("previous").isNull() | (F.col("previous") < F.lit(start))
    return summary.where(F.col("month").between(F.lit(start), F.lit(end)) & new_in_range).agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers")
    )


def passengers_over_months(summary: DataFrame) -> DataFrame:
    """Different passengers in every range of months, read from a stored :func:`month_summary`.

    Ranges begin and end in months with flights. Months are numbered without
    gaps, so a stray date centuries away adds one month, not all between.
    """
    numbered = summary.select("month").distinct().withColumn("no", F.row_number().over(Window.orderBy("month")))
    months = numbered.withColumn("months", F.max("no").over(Window.partitionBy()))
    before = numbered.select(F.col("month").alias("previous"), F.col("no").alias("previous_no"))
    # a summary row counts in the ranges that start after its previous month
    starts = F.explode(F.sequence(F.coalesce("previous_no", F.lit(0)) + 1, F.col("no"))).alias("first_no")
    counted = (
        summary.join(numbered, "month")
        .join(before, "previous", "left")
        .select(starts, F.col("no").alias("last_no"), "passengers")
        .groupBy("first_no", "last_no")
        .agg(F.sum("passengers").alias("new"))
    )
    ranges = months.select(
        F.col("month").alias("first_month"), F.col("no").alias("first_no"), F.explode(F.sequence("no", "months")).alias("last_no")
    )
    ends = numbered.select(F.col("month").alias("last_month"), F.col("no").alias("last_no"))
    so_far = Window.partitionBy("first_month").orderBy("last_no")
    return (
        ranges.join(counted, ["first_no", "last_no"], "left")
        .join(ends, "last_no")
        .select("first_month", "last_month", F.sum(F.coalesce("new", F.lit(0))).over(so_far).alias("passengers"))
    )


def returning_flyers(flights: DataFrame) -> DataFrame:
    """For the passengers who first flew in a month, how many fly in it and each later month."""
    flown = passenger_months(flights).withColumn("cohort", F.min("month").over(Window.partitionBy("passengerId")))
    counts = flown.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("passengers"))
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("passengers"))).over(Window.partitionBy("cohort"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return counts.select("cohort", later.alias("months_after"), "passengers", (F.col("passengers") / everyone).alias("share"))
