"""Readers for the parquet tables of a travel-log data folder.

A data folder holds one parquet dataset per table: ``flight_log``,
``passengers``, ``export_lines`` and ``passenger_updates``. Readers return the
lazy scan; callers select columns and filter, and Catalyst pushes both into
the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_LOG = "flight_log"
PASSENGERS = "passengers"
EXPORT_LINES = "export_lines"
PASSENGER_UPDATES = "passenger_updates"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per passenger on a flight: passengerId, flightId, from, to, date, seq, received_at."""
    return read_table(spark, tables_dir, FLIGHT_LOG)


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger names: passengerId, firstName, lastName."""
    return read_table(spark, tables_dir, PASSENGERS)


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of CSV export files: file_name, line_no, line."""
    return read_table(spark, tables_dir, EXPORT_LINES)


def read_passenger_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of passenger names."""
    return read_table(spark, tables_dir, PASSENGER_UPDATES)
