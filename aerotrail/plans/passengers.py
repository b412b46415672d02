"""The passenger name table and its change feed.

The feed's ``change`` is read trimmed and without case (``upsert`` or
``delete``). A passenger's changes are ordered by ``changed_at``, then
``update_id``; the last one decides the current name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrail.functions.dates import utc_date
from aerotrail.plans.arrivals import last_month
from aerotrail.plans.quality import dedup_flight_log
from aerotrail.sources.versions import replace_table


def _normalised(updates: DataFrame) -> DataFrame:
    return updates.withColumn("change", F.lower(F.trim(F.col("change"))))


def passenger_change_history(updates: DataFrame) -> DataFrame:
    """Each change with the time its name held from and until, and whether it is current.

    Equal times of one passenger follow ``update_id``.
    """
    changes = _normalised(updates)
    following = Window.partitionBy("passengerId").orderBy("changed_at", "update_id")
    linked = changes.withColumn("next_changed_at", F.lead("changed_at").over(following))
    return linked.select(
        "update_id",
        "passengerId",
        "change",
        "firstName",
        "lastName",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        (F.col("next_changed_at").isNull() & (F.col("change") == "upsert")).alias("current"),
    )


def last_changes(updates: DataFrame) -> DataFrame:
    """Each passenger's last change: ``change``, ``firstName`` and ``lastName``."""
    order = F.struct("changed_at", "update_id", "change", "firstName", "lastName")
    last = _normalised(updates).groupBy("passengerId").agg(F.max(order).alias("last"))
    return last.select("passengerId", "last.change", "last.firstName", "last.lastName")


def passenger_merge(passengers: DataFrame, updates: DataFrame) -> DataFrame:
    """Current name of every passenger after applying the change feed.

    The last change per passenger is a plain aggregate (``max`` of a struct
    led by the ordering keys), so it combines map-side. Passengers without
    changes keep one of their rows: the smallest (firstName, lastName).
    """
    last = last_changes(updates)
    unchanged = (
        passengers.join(last.select("passengerId"), "passengerId", "left_anti")
        .groupBy("passengerId")
        .agg(F.min(F.struct(F.col("firstName"), F.col("lastName"))).alias("n"))
        .select("passengerId", "n.firstName", "n.lastName")
    )
    upserted = last.where(F.col("change") == "upsert").select("passengerId", "firstName", "lastName")
    return unchanged.unionByName(upserted)


def passengers_as_of(passengers: DataFrame, updates: DataFrame, as_of: str = "2022-01-01 00:00:00") -> DataFrame:
    """The passenger table as it stood at ``as_of`` (UTC): only changes made by then apply.

    Re-running a report for a past date needs the names as they were; this is
    the merge restricted to the feed's changes with ``changed_at <= as_of``.
    The instant is compared in microseconds since the epoch, so the session
    time zone does not matter.
    """
    moment = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return passenger_merge(passengers, updates.where(F.unix_micros("changed_at") <= F.lit(micros)))


def write_passenger_merge(passengers: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """Write the merged table as the new version of ``table``, which may be the one being merged.

    Applying the same changes again leaves the rows unchanged.
    """
    return replace_table(passenger_merge(passengers, updates), table)


def erase_deleted_passengers(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """The log with a null ``passengerId`` where the passenger's last change is a delete.

    Every row stays, copies included, so traffic figures don't change.
    """
    gone = last_changes(updates).where(F.col("change") == "delete").select("passengerId", F.lit(True).alias("gone"))
    erased = F.when(F.col("gone").isNull(), F.col("passengerId")).alias("passengerId")
    return flights.join(gone, "passengerId", "left").select(*(erased if c == "passengerId" else c for c in flights.columns))


def write_erased_log(flights: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """Write the log without deleted passengers as the new version of ``table``, which may be the one being read."""
    return replace_table(erase_deleted_passengers(flights, updates), table)


def records_with_names_then(flights: DataFrame, passengers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every log record with its passenger's name as it stood when the record arrived.

    The name comes from the last change by then, or from the passenger table (a
    row for each of its rows) where there was none. A change holds for a span of
    time that is cut at month ends, so records meet only the changes of their own
    month, and those of a passenger that many people share spread over the months.
    """
    records = dedup_flight_log(flights).select("seq", "passengerId", "flightId", "received_at")
    month = F.date_trunc("month", utc_date("received_at")).cast("date")
    records = records.withColumn("at", F.unix_micros("received_at")).withColumn("month", month)
    latest = F.lit(last_month(flights)).cast("date")
    changes = passenger_change_history(updates)
    start = F.date_trunc("month", utc_date("valid_from")).cast("date")
    end = F.least(F.date_trunc("month", utc_date("valid_to")).cast("date"), latest)
    spans = (
        changes.where(start <= latest)
        .select(
            "passengerId",
            F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month"),
            F.unix_micros("valid_from").alias("from_at"),
            F.coalesce(F.unix_micros("valid_to"), F.lit(2**63 - 1)).alias("to_at"),
            F.when(F.col("change") == "upsert", F.struct("firstName", "lastName"))
            .otherwise(F.struct(F.lit(None).cast("string").alias("firstName"), F.lit(None).cast("string").alias("lastName")))
            .alias("name"),
        )
        .where(F.col("from_at") < F.col("to_at"))  # of changes at one instant the last holds
    )
    r, s = records.alias("r"), spans.alias("s")
    held = (F.col("r.passengerId") == F.col("s.passengerId")) & (F.col("r.month") == F.col("s.month"))
    dated = r.join(s, held & (F.col("r.at") >= F.col("s.from_at")) & (F.col("r.at") < F.col("s.to_at")), "left").select("r.*", "s.name")
    stored_names = passengers.groupBy("passengerId").agg(F.collect_list(F.struct("firstName", "lastName")).alias("names"))
    names = F.when(F.col("name").isNotNull(), F.array("name")).otherwise(F.col("names"))
    named = dated.join(stored_names, "passengerId", "left").select(
        "seq", "passengerId", "flightId", "received_at", F.explode_outer(names).alias("n")
    )
    return named.select("seq", "passengerId", "flightId", "received_at", "n.firstName", "n.lastName")
