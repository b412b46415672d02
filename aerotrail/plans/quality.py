"""Data quality of the flight log and the passenger table.

Rows of the flight log that share ``seq`` are resent copies of one record and
equal in every column. Record-level analyses collapse them by all columns: a
hash aggregate without a sort, which merges copies before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrail.functions.dates import date_class, days_late, flight_day, utc_date
from aerotrail.operators.shares import deal

LOG_COLUMNS = ["passengerId", "flightId", "from", "to", "date", "seq", "received_at"]


def records(flights: DataFrame) -> DataFrame:
    """One row per record (distinct seq) with its seven columns and its copy count."""
    return flights.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedup_flight_log(flights: DataFrame) -> DataFrame:
    """The log with resent copies removed: one row per seq, columns unchanged."""
    return flights.select(*LOG_COLUMNS).distinct()


def date_format_profile(flights: DataFrame) -> DataFrame:
    """Rows per date form: valid, past_month_end, malformed or null."""
    return flights.groupBy(date_class("date").alias("date_class")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_log_records(flights: DataFrame) -> DataFrame:
    """Records held more than once, with their copy count and ids."""
    return (
        records(flights)
        .where(F.col("copies") > 1)
        .select("seq", "copies", "passengerId", "flightId")
    )


def late_records(flights: DataFrame, max_days: int = 7) -> DataFrame:
    """Records that reached the log more than ``max_days`` days after their flight day."""
    dated = dedup_flight_log(flights).withColumn("day", flight_day("date"))
    return (
        dated.withColumn("days_late", days_late("day", "received_at"))
        .where(F.col("day").isNotNull() & (F.col("days_late") > F.lit(max_days)))
        .select("seq", "passengerId", "flightId", "day", "received_at", "days_late")
    )


def log_column_profile(flights: DataFrame) -> DataFrame:
    """Nulls and distinct non-null values of every log column; each column is read and counted by itself."""

    def profile(column: str) -> DataFrame:
        values = flights.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
        counts = values.agg(nulls.alias("nulls"), F.count("value").alias("distinct_values"))
        return counts.select(F.lit(column).alias("column"), "nulls", "distinct_values")

    return reduce(DataFrame.union, map(profile, LOG_COLUMNS))


def daily_log_arrivals(flights: DataFrame, max_days: int = 7) -> DataFrame:
    """Per UTC arrival date: records received, late ones and ones without a usable date."""
    dated = dedup_flight_log(flights).withColumn("day", flight_day("date"))
    late = F.col("day").isNotNull() & (days_late("day", "received_at") > F.lit(max_days))
    return dated.groupBy(utc_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(late.cast("long")).alias("late"),
        F.sum(F.col("day").isNull().cast("long")).alias("no_day"),
    )


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first rule a record breaks, or null when it is clean."""
    return (
        F.when(F.col("passengerId").isNull(), F.lit("null_passenger"))
        .when(F.col("flightId").isNull(), F.lit("null_flight"))
        .when(flight_day("date").isNull(), F.lit("bad_date"))
        .when(F.col("from").isNull() | F.col("to").isNull(), F.lit("null_country"))
    )


def quarantine_log_rows(flights: DataFrame) -> DataFrame:
    """Every record once: seq, its copies and the first rule it breaks (null if clean)."""
    recs = records(flights)
    return recs.select("seq", "copies", quarantine_reason(recs).alias("reason"))


def write_quarantine(flights: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean records and quarantined records (with reason) as two parquet tables."""
    recs = records(flights)
    checked = recs.withColumn("reason", quarantine_reason(recs))
    checked.where(F.col("reason").isNull()).select(*LOG_COLUMNS, "copies").write.mode(
        "overwrite"
    ).parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "copies", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)


def dated_records(flights: DataFrame) -> DataFrame:
    """Usable records with a real date column, year and month (text unchanged)."""
    dated = dedup_flight_log(flights).withColumn("day", flight_day("date"))
    return dated.where(
        F.col("passengerId").isNotNull() & F.col("flightId").isNotNull() & F.col("day").isNotNull()
    ).select(
        "seq", "passengerId", "flightId", "from", "to", "day", "received_at",
        F.year("day").alias("year"), F.month("day").alias("month"),
    )


def write_dated_table(flights: DataFrame, path: str) -> None:
    """Write the dated records partitioned by year and month, replacing the table.

    Records are range-partitioned by (year, month, seq) before the write, so
    each task writes into one or two partition folders while a busy month is
    still spread over many tasks (a plain repartition by month would give a
    whole month to one task). Dynamic overwrite is not used: a rerun replaces
    the whole table.
    """
    (
        dated_records(flights)
        .repartitionByRange("year", "month", "seq")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(path)
    )


def passengers_without_names(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Flying passengers with no passenger-table row, and their log rows."""
    counts = flights.where(F.col("passengerId").isNotNull()).groupBy("passengerId").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.join(passengers.select("passengerId"), "passengerId", "left_anti")


def passengers_without_flights(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passenger-table ids never seen in the flight log, with their table rows."""
    named = passengers.groupBy("passengerId").agg(F.count(F.lit(1)).alias("name_rows"))
    # distinct ids collapse map-side, so the anti join shuffles one row per id per task
    flying = flights.select("passengerId").where(F.col("passengerId").isNotNull()).distinct()
    return named.join(flying, "passengerId", "left_anti")


def duplicate_passenger_ids(passengers: DataFrame) -> DataFrame:
    """Ids held more than once, with the row count and distinct (first, last) name pairs."""
    per_name = passengers.groupBy("passengerId", "firstName", "lastName").agg(
        F.count(F.lit(1)).alias("c")
    )
    return (
        per_name.groupBy("passengerId")
        .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("names"))
        .where(F.col("copies") > 1)
    )


def repair_flight_log(flights: DataFrame) -> DataFrame:
    """One row per record with countries and day repaired from the records of its flight number.

    A flight number serves one route: its most frequent country text stands for all
    its records, the first in code point order on ties. A record without a good
    date takes the one its flight number carries, if there is exactly one. Records
    without a flight number keep what they have.

    Copies of a record share its flight number, so the log is shuffled once, by
    flight number: copies are dropped, countries and dates counted and records
    repaired where they then are.
    """
    good = F.when(date_class("date") == "valid", flight_day("date"))
    numbered = deal(flights.where(F.col("flightId").isNotNull()).select(*LOG_COLUMNS), flights.count(), "flightId").distinct()
    texts = {"from": F.col("from"), "to": F.col("to"), "day": good.cast("string")}
    told = F.explode(F.array(*(F.struct(F.lit(of).alias("of"), text.alias("text")) for of, text in texts.items()))).alias("t")
    told_texts = numbered.select("flightId", told).select("flightId", "t.of", "t.text").where(F.col("text").isNotNull())
    counts = told_texts.groupBy("flightId", "of", "text").agg(F.count(F.lit(1)).alias("n"))

    def usual(column: str) -> Column:
        most = F.min(F.when(F.col("of") == column, F.struct((-F.col("n")).alias("n"), "text")))
        return most["text"].alias(f"usual_{column}")

    day = F.when(F.col("of") == "day", F.col("text"))
    only_day = F.when(F.min(day) == F.max(day), F.min(day)).cast("date").alias("only_day")
    route = counts.groupBy("flightId").agg(usual("from"), usual("to"), only_day)
    repaired = numbered.join(route, "flightId", "left").select(
        "seq",
        "passengerId",
        "flightId",
        F.col("usual_from").alias("from"),
        F.col("usual_to").alias("to"),
        F.coalesce(good, "only_day").alias("day"),
        "received_at",
    )
    unnumbered = dedup_flight_log(flights.where(F.col("flightId").isNull()))
    return repaired.union(unnumbered.select("seq", "passengerId", "flightId", "from", "to", good.alias("day"), "received_at"))
