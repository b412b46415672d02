"""Flight and passenger activity over time.

A *flight* is a distinct pair of flightId and date text whose text has a day
(see :mod:`aerotrail.functions.dates`). Calendar outputs that must include
empty days or months build their calendar from the bounds of the data with
``sequence``; the calendar is bounded by the date span, not by the row count.
Moving sums are computed by spreading each day's count over the days it
contributes to, so no step needs one ordered partition of the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrail.functions.dates import flight_day
from aerotrail.operators.shares import deal
from aerotrail.plans.common import dated_flights, day_between, flown_rows


def distinct_flights(flights: DataFrame) -> DataFrame:
    """Each distinct flight with its parsed day and month."""
    return dated_flights(flights).select(
        "flightId", "date", "day", F.month("day").alias("month")
    )


def flights_per_month(flights: DataFrame) -> DataFrame:
    """Distinct flights per month of the year, all years merged, by month.

    The result has at most twelve rows, so it is sorted in one partition
    rather than through a sampled range shuffle.
    """
    return (
        dated_flights(flights)
        .groupBy(F.month("day").alias("Month"))
        .agg(F.count(F.lit(1)).alias("Number_of_Flights"))
        .coalesce(1)
        .sortWithinPartitions("Month")
    )


def flights_per_year_month(flights: DataFrame) -> DataFrame:
    """Distinct flights per calendar month, years kept apart."""
    return (
        dated_flights(flights)
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def _flights_per_day(flights: DataFrame) -> DataFrame:
    return dated_flights(flights).groupBy("day").agg(F.count(F.lit(1)).alias("flights"))


def _calendar(per_period: DataFrame, column: str, step: str) -> DataFrame:
    """Every period from the first to the last value of ``column``, numbered from 0.

    The bounds aggregate also reads the other columns, so it shares the
    per-period aggregate's shuffle with the joins instead of recomputing it.
    """
    touch = [F.max(c).alias(f"_touch_{i}") for i, c in enumerate(per_period.columns) if c != column]
    bounds = per_period.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), *touch)
    return bounds.select(
        F.posexplode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias("period_no", column)
    )


def flights_per_day_moving(flights: DataFrame, window_days: int = 7) -> DataFrame:
    """Flights per day for every day of the span, with a trailing moving average.

    Each day's count is sent to the ``window_days`` days whose window holds it
    and summed there: a distributed aggregate instead of a global window.
    """
    daily = _flights_per_day(flights)
    spread = (
        daily.select(
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(window_days - 1)),
                    lambda k: F.date_add(F.col("day"), k),
                )
            ).alias("day"),
            "flights",
        )
        .groupBy("day")
        .agg(F.sum("flights").alias("window_sum"))
    )
    calendar = _calendar(daily, "day", "1 DAY")
    return (
        calendar.join(daily, "day", "left")
        .join(spread, "day", "left")
        .select(
            "day",
            F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
            (F.coalesce("window_sum", F.lit(0)) / F.lit(float(window_days))).alias("avg_7d"),
        )
    )


def monthly_flight_change(flights: DataFrame) -> DataFrame:
    """Flights per calendar month over the whole span with the change from the month before."""
    monthly = (
        dated_flights(flights)
        .groupBy(F.trunc("day", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    calendar = _calendar(monthly, "month_start", "1 MONTH")
    previous = monthly.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("flights").alias("prev_count"),
    )
    current = F.coalesce("flights", F.lit(0)).cast("bigint")
    prev = F.when(F.col("period_no") > 0, F.coalesce("prev_count", F.lit(0)).cast("bigint"))
    return (
        calendar.join(monthly, "month_start", "left")
        .join(previous, "month_start", "left")
        .select(
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            current.alias("flights"),
            prev.alias("prev_flights"),
            (current - prev).alias("change"),
        )
    )


def flights_pivot_year_month(flights: DataFrame) -> DataFrame:
    """A year-by-month grid of distinct flights, one row per year."""
    months = list(range(1, 13))
    grid = (
        dated_flights(flights)
        .select(F.year("day").alias("year"), F.month("day").alias("month"))
        .groupBy("year")
        .pivot("month", months)
        .count()
    )
    return grid.select(
        "year",
        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months],
    )


def flights_rollup(flights: DataFrame) -> DataFrame:
    """Distinct flights per year and month, with year subtotals and a grand total."""
    return (
        dated_flights(flights)
        .select(F.year("day").alias("year"), F.month("day").alias("month"))
        .rollup("year", "month")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def passengers_per_month(flights: DataFrame) -> DataFrame:
    """Distinct passengers and rows per calendar month."""
    return (
        flown_rows(flights)
        .groupBy("year", "month")
        .agg(
            F.countDistinct("passengerId").alias("passengers"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def flights_between(
    flights: DataFrame,
    start: dt.date | str = "2022-04-01",
    end: dt.date | str = "2022-06-30",
) -> DataFrame:
    """Log rows, copies included, whose day lies in [start, end], plus the day."""
    return flights.where(day_between(start, end)).withColumn("day", flight_day("date"))


def passenger_flight_counts(flights: DataFrame) -> DataFrame:
    """Rows with a non-null flightId per passengerId; null ids form one group."""
    return flights.groupBy("passengerId").agg(F.count("flightId").alias("flights"))


def frequent_flyers(flights: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The k passengers with the most flight rows, matched with their names afterwards.

    The cut comes before the name match, as the report defines it: a kept
    passenger without a name row (the null group always) yields nothing and
    is not replaced, and one with several name rows yields one row each. Ties
    at the cut keep the smaller ids, null first. The cut is a bounded top-k
    (TakeOrderedAndProject), and its k rows are broadcast to the name scan.
    """
    top = (
        passenger_flight_counts(flights)
        .orderBy(F.col("flights").desc(), F.col("passengerId").asc_nulls_first())
        .limit(k)
    )
    named = passengers.join(F.broadcast(top), "passengerId", "inner")
    return named.select(
        F.col("passengerId").alias("Passenger_ID"),
        F.col("flights").alias("Number_of_Flights"),
        F.col("firstName").alias("First_name"),
        F.col("lastName").alias("Last_name"),
    ).orderBy(
        F.col("Number_of_Flights").desc(),
        "Passenger_ID",
        F.col("First_name").asc_nulls_first(),
        F.col("Last_name").asc_nulls_first(),
    )


def named_flight_counts(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Every flying passenger's count with each of its name rows (null names if none)."""
    counts = passenger_flight_counts(flights.where(F.col("passengerId").isNotNull()))
    return counts.join(passengers, "passengerId", "left").select(
        "passengerId", "flights", "firstName", "lastName"
    )


def _count_ranks(counts: DataFrame, partition: list[str]) -> DataFrame:
    """Rank table of the distinct count values within each partition.

    The distinct values of a count are few: k distinct positive counts need at
    least k(k+1)/2 rows, so this table stays small at any scale and its window
    is cheap.
    """
    values = counts.groupBy(*partition, "flights").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy(*partition).orderBy(F.col("flights").desc())
    above = Window.partitionBy(*partition).orderBy(F.col("flights").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return values.select(
        *partition,
        "flights",
        F.dense_rank().over(order).cast("bigint").alias("dense"),
        (F.coalesce(F.sum("holders").over(above), F.lit(0)) + 1).cast("bigint").alias("place"),
    )


def frequent_flyer_ranks(flights: DataFrame) -> DataFrame:
    """Every passenger's count with its dense rank (equal counts share a rank)."""
    counts = passenger_flight_counts(flights.where(F.col("passengerId").isNotNull()))
    ranks = _count_ranks(counts.withColumn("_all", F.lit(0)), ["_all"]).select(
        "flights", F.col("dense").alias("rank")
    )
    return counts.join(ranks, "flights").select("passengerId", "flights", "rank")


def _top_per_period(flights: DataFrame, period: list, k: int) -> DataFrame:
    """Per period, passengers whose place (one plus those with more flights) is at most k."""
    day = flight_day("date")
    columns = {"year": F.year(day), "month": F.month(day)}
    counts = (
        flights.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull())
        .select("passengerId", *[columns[p].alias(p) for p in period])
        .where(F.col("year").isNotNull())
        .groupBy(*period, "passengerId")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    places = _count_ranks(counts, period).where(F.col("place") <= k).select(*period, "flights", "place")
    return counts.join(places, [*period, "flights"]).select(*period, "passengerId", "flights", "place")


def frequent_flyers_per_year(flights: DataFrame, k: int = 10) -> DataFrame:
    """Each year's k most frequent flyers, all ties at the cut kept.

    A passenger's place is one plus the passengers with more flights that
    year, computed on the small table of distinct counts per year instead of
    a window over all passengers of a year.
    """
    return _top_per_period(flights, ["year"], k)


def top_flyers_per_month(flights: DataFrame, k: int = 10) -> DataFrame:
    """Each calendar month's k most frequent flyers (dated rows), ties at the cut kept."""
    return _top_per_period(flights, ["year", "month"], k)


def flights_per_passenger_histogram(flights: DataFrame) -> DataFrame:
    """How many passengers have each flight-row count (0 included)."""
    counts = passenger_flight_counts(flights.where(F.col("passengerId").isNotNull()))
    return counts.groupBy("flights").agg(F.count(F.lit(1)).alias("passengers"))


def monthly_passenger_counts(flights: DataFrame) -> DataFrame:
    """Each passenger's dated flight rows per calendar month."""
    return (
        flown_rows(flights)
        .groupBy("passengerId", "year", "month")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def passenger_activity_span(flights: DataFrame) -> DataFrame:
    """First and last flying day, active days and distinct flights per passenger."""
    legs = deal(flown_rows(flights).select("passengerId", "flightId", "day"), flights.count(), "passengerId", "day").distinct()
    days = legs.groupBy("passengerId", "day").agg(F.count(F.lit(1)).alias("flights"))
    return days.groupBy("passengerId").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("flights").alias("flights"),
    )


def days_between_flights(flights: DataFrame) -> DataFrame:
    """Gap in days between each flying day of a passenger and the one before.

    The window holds a passenger's distinct flying days, which the calendar
    bounds, so even the busiest passenger's partition stays small.
    """
    days = flown_rows(flights).select("passengerId", "day").distinct()
    w = Window.partitionBy("passengerId").orderBy("day")
    return (
        days.withColumn("prev_day", F.lag("day").over(w))
        .where(F.col("prev_day").isNotNull())
        .select(
            "passengerId",
            "day",
            "prev_day",
            F.datediff("day", "prev_day").alias("gap_days"),
        )
    )
