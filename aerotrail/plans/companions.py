"""Who flies with whom.

Two log rows *join* when they are on the same flight and the first row's
passenger id is smaller. The together reports count joined row pairs, so
repeated rows multiply: two rows of each passenger on one flight count four.
Rather than joining raw rows, every analysis first aggregates the log to one
row per (flight, passenger) with its row count; the product of two counts is
the number of joined row pairs of that passenger pair on that flight. The
pair join therefore sees each passenger once per flight however many copies
the log holds, and :func:`aerotrail.operators.pairs.pair_members` splits any
flight key hot enough to overload one task.

The "distinct flight" analyses (shared flights, companions, Jaccard) count a
flight once per passenger instead, keyed by flight number and parsed day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotrail.functions.dates import flight_day
from aerotrail.operators.components import connected_components
from aerotrail.operators.pairs import DEFAULT_PAIRS_PER_TASK, meetings, pair_members, totals
from aerotrail.operators.shares import deal, tasks_for
from aerotrail.plans.common import day_between, sorted_result

FLIGHT = ["flightId", "date"]


def by_pair(pairs: DataFrame, total: float, first: str = "passenger_1", second: str = "passenger_2") -> DataFrame:
    """Pairs hash-partitioned by the pair before they are counted.

    One flight's pairs seldom meet the same pair again in the same task, so a
    map-side partial aggregate would cost a hash table without shrinking the
    shuffle; partitioning by the pair first lets the count run once, after
    the shuffle. There are about ``total`` pairs, of which a task gets no more
    than it can count in memory.
    """
    return deal(pairs, total, first, second, most=DEFAULT_PAIRS_PER_TASK)


def _smaller_first() -> list[Column]:
    return [F.least("member_1", "member_2").alias("passenger_1"), F.greatest("member_1", "member_2").alias("passenger_2")]


def _known(flights: DataFrame) -> DataFrame:
    return flights.where(
        F.col("passengerId").isNotNull() & F.col("flightId").isNotNull() & F.col("date").isNotNull()
    )


def flight_members(flights: DataFrame) -> DataFrame:
    """One row per (flightId, date text, passengerId) with its number of log rows."""
    rows = deal(_known(flights).select(*FLIGHT, "passengerId"), flights.count(), *FLIGHT, "passengerId")
    return rows.groupBy(*FLIGHT, "passengerId").agg(F.count(F.lit(1)).alias("rows"))


def co_passengers(flights: DataFrame, **skew) -> DataFrame:
    """Each passenger pair on each flight and date with its joined row pairs."""
    tasks = tasks_for(flights.sparkSession, flights.count())
    pairs = pair_members(flight_members(flights), FLIGHT, carry=["rows"], tasks=tasks, **skew)
    return pairs.select(
        F.col("member_1").alias("passenger_1"),
        F.col("member_2").alias("passenger_2"),
        "flightId",
        "date",
        (F.col("rows_1") * F.col("rows_2")).alias("joined"),
    )


def pair_totals(flights: DataFrame, **skew) -> DataFrame:
    """Joined row pairs per passenger pair over all flights (no threshold)."""
    totals = meetings(_known(flights), FLIGHT, **skew).groupBy("member_1", "member_2").agg(F.sum("times").alias("together"))
    return totals.select(*_smaller_first(), "together")


def flights_together(flights: DataFrame, more_than: int = 3, **skew) -> DataFrame:
    """Passenger pairs with more than ``more_than`` joined row pairs on shared flights."""
    together = (
        pair_totals(flights, **skew)
        .where(F.col("together") > F.lit(more_than))
        .select(
            F.col("passenger_1").alias("Passenger_1_ID"),
            F.col("passenger_2").alias("Passenger_2_ID"),
            F.col("together").alias("Number_of_Flights_Together"),
        )
    )
    return sorted_result(together, F.col("Number_of_Flights_Together").desc(), "Passenger_1_ID", "Passenger_2_ID")


def flights_together_named(
    flights: DataFrame, passengers: DataFrame, more_than: int = 3, **skew
) -> DataFrame:
    """The flew-together pairs with both passengers' names.

    Each side is matched with its name rows (null names when it has none), so
    a passenger with several name rows gives one row per combination.
    """
    pairs = pair_totals(flights, **skew).where(F.col("together") > F.lit(more_than))
    names = passengers.select("passengerId", "firstName", "lastName")
    first = names.select(
        F.col("passengerId").alias("passenger_1"),
        F.col("firstName").alias("first_name_1"),
        F.col("lastName").alias("last_name_1"),
    )
    second = names.select(
        F.col("passengerId").alias("passenger_2"),
        F.col("firstName").alias("first_name_2"),
        F.col("lastName").alias("last_name_2"),
    )
    return (
        pairs.join(first, "passenger_1", "left")
        .join(second, "passenger_2", "left")
        .select("passenger_1", "first_name_1", "last_name_1", "passenger_2", "first_name_2", "last_name_2",
                "together")
    )


def _flight_number_members(rows: DataFrame) -> DataFrame:
    """One row per (flightId, passengerId) with row count and first and last day."""
    return rows.groupBy("flightId", "passengerId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def co_passengers_any_date(flights: DataFrame, **skew) -> DataFrame:
    """Pairs sharing a flight number on any dates, with the first passenger's day span."""
    rows = (
        flights.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull())
        .withColumn("day", flight_day("date"))
        .where(F.col("day").isNotNull())
    )
    pairs = pair_members(
        _flight_number_members(rows), ["flightId"], carry=["rows", "first_day", "last_day"], **skew
    )
    return pairs.select(
        F.col("member_1").alias("passenger_1"),
        F.col("member_2").alias("passenger_2"),
        "flightId",
        (F.col("rows_1") * F.col("rows_2")).alias("joined"),
        F.col("first_day_1").alias("first_day"),
        F.col("last_day_1").alias("last_day"),
    )


def flown_together_in_range(
    flights: DataFrame,
    more_than: int = 3,
    start: dt.date | str = "2022-01-01",
    end: dt.date | str = "2022-12-31",
    **skew,
) -> DataFrame:
    """Pairs sharing more than ``more_than`` joined rows on flight numbers within [start, end].

    Rows join on the flight number alone, whatever their days. ``From`` and
    ``To`` are the first and last day of the first passenger's joined rows.
    """
    rows = (
        flights.where(
            F.col("passengerId").isNotNull()
            & F.col("flightId").isNotNull()
            & day_between(start, end)
        )
        .withColumn("day", flight_day("date"))
    )
    pairs = pair_members(
        _flight_number_members(rows), ["flightId"], carry=["rows", "first_day", "last_day"], **skew
    )
    together = (
        by_pair(pairs, totals(rows, ["flightId"])[1], "member_1", "member_2")
        .groupBy(F.col("member_1").alias("Passenger_1_ID"), F.col("member_2").alias("Passenger_2_ID"))
        .agg(
            F.sum(F.col("rows_1") * F.col("rows_2")).alias("Number_of_Flights_Together"),
            F.min("first_day_1").alias("first"),
            F.max("last_day_1").alias("last"),
        )
        .where(F.col("Number_of_Flights_Together") > F.lit(more_than))
        .select(
            "Passenger_1_ID",
            "Passenger_2_ID",
            "Number_of_Flights_Together",
            F.date_format("first", "yyyy-MM-dd").alias("From"),
            F.date_format("last", "yyyy-MM-dd").alias("To"),
        )
    )
    return sorted_result(together, "From", "To", "Passenger_1_ID", "Passenger_2_ID")


def passenger_flights(flights: DataFrame) -> DataFrame:
    """Distinct (flightId, day, passengerId) of rows with non-null ids and a day."""
    return (
        flights.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull())
        .select("flightId", flight_day("date").alias("day"), "passengerId")
        .where(F.col("day").isNotNull())
        .distinct()
    )


def shared_flight_pairs(flights: DataFrame, **skew) -> DataFrame:
    """Per passenger pair: distinct shared flights and first and last shared day."""
    shared = meetings(passenger_flights(flights), ["flightId", "day"], **skew).groupBy("member_1", "member_2").agg(
        F.count(F.lit(1)).alias("shared"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return shared.select(*_smaller_first(), "shared", "first_day", "last_day")


def shared_flights_distinct(flights: DataFrame, min_shared: int = 2, **skew) -> DataFrame:
    """Pairs with at least ``min_shared`` distinct shared flights (copies count once)."""
    return shared_flight_pairs(flights, **skew).where(F.col("shared") >= F.lit(min_shared))


def top_companions(flights: DataFrame, k: int = 3, **skew) -> DataFrame:
    """Each passenger's ``k`` companions with the most shared flights (ties: smaller id).

    A filter on ``row_number`` lets Spark insert a partial per-task top-k
    before the shuffle, so even a passenger with a huge number of companions
    sends only k rows per task to the final ranking.
    """
    shared = shared_flight_pairs(flights, **skew)
    sides = F.explode(
        F.array(
            F.struct(F.col("passenger_1").alias("passengerId"), F.col("passenger_2").alias("companionId")),
            F.struct(F.col("passenger_2").alias("passengerId"), F.col("passenger_1").alias("companionId")),
        )
    ).alias("s")
    both = shared.select(sides, "shared").select("s.passengerId", "s.companionId", "shared")
    order = Window.partitionBy("passengerId").orderBy(F.col("shared").desc(), F.col("companionId"))
    return (
        both.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(k))
        .select("passengerId", F.col("rank").cast("int"), "companionId", "shared")
    )


def companion_jaccard(flights: DataFrame, min_shared: int = 2, **skew) -> DataFrame:
    """Shared distinct flights over the flights either passenger took."""
    per_passenger = passenger_flights(flights).groupBy("passengerId").agg(
        F.count(F.lit(1)).alias("flights")
    )
    shared = shared_flights_distinct(flights, min_shared, **skew)
    first = per_passenger.select(F.col("passengerId").alias("passenger_1"), F.col("flights").alias("n1"))
    second = per_passenger.select(F.col("passengerId").alias("passenger_2"), F.col("flights").alias("n2"))
    union = F.col("n1") + F.col("n2") - F.col("shared")
    return (
        shared.join(first, "passenger_1")
        .join(second, "passenger_2")
        .select(
            "passenger_1",
            "passenger_2",
            "shared",
            union.alias("union"),
            (F.col("shared") / union).alias("jaccard"),
        )
    )


def flights_together_per_year(flights: DataFrame, more_than: int = 3, **skew) -> DataFrame:
    """Per calendar year, pairs with more than ``more_than`` joined row pairs that year."""
    dated = _known(flights).withColumn("year", F.year(flight_day("date"))).where(F.col("year").isNotNull())
    totals = meetings(dated, [*FLIGHT, "year"], **skew).groupBy("year", "member_1", "member_2").agg(F.sum("times").alias("together"))
    return totals.where(F.col("together") > F.lit(more_than)).select("year", *_smaller_first(), "together")


def pair_count_histogram(flights: DataFrame, **skew) -> DataFrame:
    """How many pairs have each joined-row-pair count."""
    return pair_totals(flights, **skew).groupBy("together").agg(F.count(F.lit(1)).alias("pairs"))


def flight_sizes(flights: DataFrame) -> DataFrame:
    """Rows, passengers, nameless rows and joined row pairs per flight.

    Joined row pairs follow from the per-passenger row counts c: the sum of
    c_p * c_q over p < q is ((sum c)^2 - sum c^2) / 2, so no pair join runs.
    """
    numbered = flights.where(F.col("flightId").isNotNull() & F.col("date").isNotNull()).select(*FLIGHT, "passengerId")
    dealt = deal(numbered, flights.count(), *FLIGHT, "passengerId")
    per_passenger = dealt.groupBy(*FLIGHT, "passengerId").agg(F.count(F.lit(1)).alias("c"))
    known = F.col("passengerId").isNotNull()
    total_known = F.sum(F.when(known, F.col("c")))
    squares = F.sum(F.when(known, F.col("c") * F.col("c")))
    return per_passenger.groupBy("flightId", "date").agg(
        F.sum("c").alias("rows"),
        F.count("passengerId").alias("passengers"),
        F.coalesce(F.sum(F.when(~known, F.col("c"))), F.lit(0)).alias("null_passengers"),
        F.coalesce(((total_known * total_known - squares) / 2).cast("bigint"), F.lit(0)).alias("pair_rows"),
    )


def reused_flight_ids(flights: DataFrame) -> DataFrame:
    """Flight numbers whose rows carry more than one distinct day."""
    return (
        flights.where(F.col("flightId").isNotNull())
        .withColumn("day", flight_day("date"))
        .where(F.col("day").isNotNull())
        .groupBy("flightId")
        .agg(
            F.countDistinct("day").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("days") > 1)
    )


def travel_groups(flights: DataFrame, more_than: int = 3, **skew) -> DataFrame:
    """Connected components of the pairs that flew together more than ``more_than`` times."""
    edges = pair_totals(flights, **skew).where(F.col("together") > F.lit(more_than))
    members = connected_components(edges, "passenger_1", "passenger_2")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("passengerId"), F.col("component").alias("group_id"), "group_size"
    )


def approx_distinct_pairs(flights: DataFrame, rsd: float = 0.01, **skew) -> DataFrame:
    """Estimated number of distinct passenger pairs that shared a flight.

    The pairs stream from the join straight into a HyperLogLog sketch that
    each task combines locally; only sketches are shuffled and no pair list
    is ever stored.
    """
    members = _known(flights).select(*FLIGHT, "passengerId").distinct()
    pairs = pair_members(members, FLIGHT, **skew)
    return pairs.agg(
        F.approx_count_distinct(F.struct("member_1", "member_2"), rsd).cast("double").alias("pairs_est")
    )
