"""Estimates that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) that each
task builds and merges map-side; quantiles use Spark's mergeable quantile
summaries (``percentile_approx``). The relative standard deviation and the
quantile accuracy are parameters; the defaults keep the errors well inside
5 % of the count and 1 % of the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.plans.common import flown_rows


def approx_passengers_per_month(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct passengers per calendar month; the months are exact."""
    return flown_rows(flights).groupBy("year", "month").agg(
        F.approx_count_distinct("passengerId", rsd).cast("double").alias("passengers_est")
    )


def approx_daily_passengers(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct passengers per flight day; the days are exact."""
    return flown_rows(flights).groupBy("day").agg(
        F.approx_count_distinct("passengerId", rsd).cast("double").alias("passengers_est")
    )


def _passenger_counts(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(F.count("flightId").alias("flights"))
    )


def approx_top_flyers(flights: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` heaviest flyers by rows with a non-null flightId, equal counts by id.

    Counts combine before the shuffle and spill where they must, so the exact
    answer needs no more memory than an estimate and has no error.
    """
    counts = flights.where(F.col("flightId").isNotNull() & F.col("passengerId").isNotNull()).groupBy("passengerId")
    return (
        counts.agg(F.count(F.lit(1)).cast("double").alias("flights_est"))
        .orderBy(F.desc("flights_est"), "passengerId")
        .limit(k)
    )


def approx_flight_count_quantiles(
    flights: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of flights per passenger with rank error about 1/``accuracy``."""
    qs = list(quantiles)
    est = _passenger_counts(flights).agg(
        F.percentile_approx("flights", qs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("flights"))
    return est.select(F.explode(pairs).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.flights").cast("bigint").alias("flights")
    )
