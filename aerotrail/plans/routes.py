"""Routes and countries as the log spells them.

Country texts are free text; unless stated, they are compared exactly, so
``UK``, ``uk`` and ``United Kingdom`` are three values. Analyses over both
endpoints unfold each row into its two visits with ``explode`` over a
two-element array, which stays inside one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.functions.countries import UK, normal_country
from aerotrail.functions.dates import flight_day
from aerotrail.operators.sequences import neighbour_in_key
from aerotrail.operators.shares import deal


def _endpoints(flights: DataFrame, *keep: str) -> DataFrame:
    """Each row as two visits: (keep..., leg_end, country)."""
    ends = F.explode(
        F.array(
            F.struct(F.lit("from").alias("leg_end"), F.col("from").alias("country")),
            F.struct(F.lit("to").alias("leg_end"), F.col("to").alias("country")),
        )
    ).alias("v")
    return flights.select(*keep, ends).select(*keep, "v.leg_end", "v.country")


def route_counts(flights: DataFrame) -> DataFrame:
    """Rows and distinct flights per (from, to) pair as stored, null a value of its own."""
    return flights.groupBy("from", "to").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("flightId", "date").alias("flights"),
    )


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the most distinct flights (ties: smaller texts first)."""
    per_route = (
        flights.where(F.col("from").isNotNull() & F.col("to").isNotNull())
        .groupBy("from", "to")
        .agg(F.countDistinct("flightId", "date").alias("flights"))
    )
    return per_route.orderBy(F.col("flights").desc(), "from", "to").limit(k)


def route_month_counts(flights: DataFrame) -> DataFrame:
    """Distinct flights per route (both texts non-null, as stored) and calendar month."""
    dated = (
        flights.where(F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("flightId").isNotNull())
        .withColumn("day", flight_day("date"))
        .where(F.col("day").isNotNull())
    )
    return dated.groupBy("from", "to", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.countDistinct("flightId", "date").alias("flights")
    )


def country_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and distinct passengers per country text."""
    visits = _endpoints(flights, "passengerId").where(F.col("country").isNotNull())
    return visits.groupBy("country").agg(
        F.sum(F.when(F.col("leg_end") == "from", 1).otherwise(0)).cast("bigint").alias("departures"),
        F.sum(F.when(F.col("leg_end") == "to", 1).otherwise(0)).cast("bigint").alias("arrivals"),
        F.countDistinct("passengerId").alias("passengers"),
    )


def route_cube(flights: DataFrame) -> DataFrame:
    """Rows per (from, to), per from, per to and overall, with flags for the totals."""
    return flights.cube("from", "to").agg(
        F.grouping("from").cast("boolean").alias("from_all"),
        F.grouping("to").cast("boolean").alias("to_all"),
        F.count(F.lit(1)).alias("rows"),
    ).select("from", "to", "from_all", "to_all", "rows")


def country_spellings(flights: DataFrame) -> DataFrame:
    """Each stored country text, how often it is used and its trimmed upper-case form."""
    visits = _endpoints(flights).where(F.col("country").isNotNull())
    return visits.groupBy(F.col("country").alias("value")).agg(
        F.count(F.lit(1)).alias("uses")
    ).select("value", "uses", normal_country("value").alias("normal"))


def distinct_countries_per_passenger(flights: DataFrame) -> DataFrame:
    """Distinct country texts among each passenger's origins and destinations."""
    visits = _endpoints(flights.where(F.col("passengerId").isNotNull()), "passengerId").where(
        F.col("country").isNotNull()
    )
    return visits.select("passengerId", "country").distinct().groupBy("passengerId").agg(
        F.count(F.lit(1)).alias("countries")
    )


def first_visit_per_country(flights: DataFrame) -> DataFrame:
    """Per passenger and country: the first day it was touched and how many visits."""
    dated = flights.where(F.col("passengerId").isNotNull()).withColumn("day", flight_day("date")).where(
        F.col("day").isNotNull()
    )
    visits = _endpoints(dated, "passengerId", "day").where(F.col("country").isNotNull()).drop("leg_end")
    return deal(visits, 2 * flights.count(), "passengerId", "country").groupBy("passengerId", "country").agg(
        F.min("day").alias("first_day"), F.count(F.lit(1)).alias("visits")
    )


def uk_entries_per_month(flights: DataFrame, country: str = UK) -> DataFrame:
    """Visits to ``country`` (exact text) per calendar month, with distinct passengers."""
    dated = flights.withColumn("day", flight_day("date")).where(F.col("day").isNotNull())
    visits = _endpoints(dated, "passengerId", "day").where(F.col("country") == F.lit(country))
    return visits.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("passengerId").alias("passengers")
    )


def connecting_legs(flights: DataFrame, slices: int | None = None) -> DataFrame:
    """Per passenger: legs, and legs that depart from where the previous one arrived.

    Legs are records (copies sharing ``seq`` are one) ordered by date text then
    seq. The previous leg comes from :func:`neighbour_in_key`, which splits a
    heavy passenger across tasks instead of a per-passenger window.
    """
    legs = (
        flights.where(F.col("passengerId").isNotNull() & F.col("date").isNotNull())
        .select("passengerId", "date", "seq", "from", "to")
        .distinct()
    )
    linked = neighbour_in_key(legs, "passengerId", ["date", "seq"], ["to"], -1, "prev_", slices)
    return linked.groupBy("passengerId").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(
            F.when(F.col("prev_to").isNotNull() & (F.col("from") == F.col("prev_to")), 1).otherwise(0)
        ).cast("bigint").alias("connected"),
    )


def round_trips(flights: DataFrame) -> DataFrame:
    """Per passenger: legs, and legs later matched by a leg on the reverse route.

    A leg A is returned when another leg B of the passenger runs the reverse
    route on A's day or later. Rather than pairing legs, each (passenger,
    route) is summarised by its latest day and how many legs fall on it; a leg
    then needs one lookup of its reverse route. For a route from a country to
    itself the reverse is the route itself, and the leg must not be its own
    match.
    """
    legs = (
        flights.where(
            F.col("passengerId").isNotNull() & F.col("from").isNotNull() & F.col("to").isNotNull()
        )
        .withColumn("day", flight_day("date"))
        .where(F.col("day").isNotNull())
        .select("seq", "passengerId", "from", "to", "day")
        .distinct()
    )
    per_day = legs.groupBy("passengerId", "from", "to", "day").agg(F.count(F.lit(1)).alias("n"))
    last = per_day.groupBy("passengerId", "from", "to").agg(F.max(F.struct("day", "n")).alias("m"))
    reverse = last.select(
        "passengerId",
        F.col("to").alias("from"),
        F.col("from").alias("to"),
        F.col("m.day").alias("rev_last"),
        F.col("m.n").alias("rev_on_last"),
    )
    self_route = F.col("from") == F.col("to")
    returned = F.when(
        F.col("rev_last").isNull(), F.lit(False)
    ).when(
        ~self_route, F.col("rev_last") >= F.col("day")
    ).otherwise(
        (F.col("rev_last") > F.col("day")) | (F.col("rev_on_last") > 1)
    )
    return (
        per_day.join(reverse, ["passengerId", "from", "to"], "left")
        .groupBy("passengerId")
        .agg(
            F.sum("n").alias("legs"),
            F.sum(F.when(returned, F.col("n")).otherwise(0)).cast("bigint").alias("returned"),
        )
    )
