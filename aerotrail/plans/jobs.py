"""Analyses bound to the tables of a data folder.

Each function takes a session and the folder holding the parquet tables
(``flight_log.parquet``, ``passengers.parquet``, ...) and returns the lazy
result of one analysis with its default parameters. These are the entry
points a scheduler or notebook calls; the functions they wrap take
DataFrames and parameters for any other use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotrail import schemas
from aerotrail.plans import activity, approx, arrivals, companions, exposure, itineraries, loyalty, manifests, passengers, quality, reports, routes
from aerotrail.session import work_area
from aerotrail.sources import exports
from aerotrail.sources.versions import replace_table
from aerotrail.sources.tables import (
    read_export_lines,
    read_flight_log,
    read_passenger_updates,
    read_passengers,
)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_log(spark, tables_dir)


# --- activity over time -----------------------------------------------------

def distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.distinct_flights(_log(spark, tables_dir))


def flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_month(_log(spark, tables_dir))


def flights_per_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_year_month(_log(spark, tables_dir))


def flights_per_day_moving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_day_moving(_log(spark, tables_dir))


def monthly_flight_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_flight_change(_log(spark, tables_dir))


def flights_pivot_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_pivot_year_month(_log(spark, tables_dir))


def flights_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_rollup(_log(spark, tables_dir))


def passengers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.passengers_per_month(_log(spark, tables_dir))


def flights_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_between(_log(spark, tables_dir), "2022-04-01", "2022-06-30")


def passenger_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.passenger_flight_counts(_log(spark, tables_dir))


def frequent_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.frequent_flyers(_log(spark, tables_dir), read_passengers(spark, tables_dir), k=100)


def named_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.named_flight_counts(_log(spark, tables_dir), read_passengers(spark, tables_dir))


def frequent_flyer_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.frequent_flyer_ranks(_log(spark, tables_dir))


def frequent_flyers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.frequent_flyers_per_year(_log(spark, tables_dir), k=10)


def top_flyers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_flyers_per_month(_log(spark, tables_dir), k=10)


def flights_per_passenger_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_passenger_histogram(_log(spark, tables_dir))


def monthly_passenger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_passenger_counts(_log(spark, tables_dir))


def passenger_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.passenger_activity_span(_log(spark, tables_dir))


def days_between_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.days_between_flights(_log(spark, tables_dir))


# --- co-travel --------------------------------------------------------------

def co_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.co_passengers(_log(spark, tables_dir))


def co_passengers_any_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.co_passengers_any_date(_log(spark, tables_dir))


def flights_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flights_together(_log(spark, tables_dir), more_than=3)


def flights_together_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flights_together_named(_log(spark, tables_dir), read_passengers(spark, tables_dir), more_than=3)


def flown_together_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together_in_range(
        _log(spark, tables_dir), more_than=3, start="2022-01-01", end="2022-12-31"
    )


def shared_flights_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.shared_flights_distinct(_log(spark, tables_dir), min_shared=2)


def top_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.top_companions(_log(spark, tables_dir), k=3)


def companion_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.companion_jaccard(_log(spark, tables_dir), min_shared=2)


def flights_together_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flights_together_per_year(_log(spark, tables_dir), more_than=3)


def pair_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.pair_count_histogram(_log(spark, tables_dir))


def flight_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flight_sizes(_log(spark, tables_dir))


def reused_flight_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.reused_flight_ids(_log(spark, tables_dir))


def travel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.travel_groups(_log(spark, tables_dir), more_than=3)


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.approx_distinct_pairs(_log(spark, tables_dir))


def exposure_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.exposure_trace(_log(spark, tables_dir))


# --- itineraries ------------------------------------------------------------

def country_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.country_visits(_log(spark, tables_dir))


def country_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.country_runs(_log(spark, tables_dir))


def longest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run(_log(spark, tables_dir))


def longest_run_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_span(_log(spark, tables_dir))


def longest_run_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_overall(_log(spark, tables_dir))


def run_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.run_length_histogram(_log(spark, tables_dir))


def longest_run_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_normalized(_log(spark, tables_dir))


def journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.journeys(_log(spark, tables_dir))


def flight_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.flight_manifests(_log(spark, tables_dir), read_passengers(spark, tables_dir))


# --- passengers over several months -------------------------------------------

def passengers_over_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the month summary in the session's work area and answers from it."""
    stored = replace_table(loyalty.month_summary(_log(spark, tables_dir)), work_area(spark, "month-summary"))
    return loyalty.passengers_over_months(stored)


def returning_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.returning_flyers(_log(spark, tables_dir))


# --- routes and countries ---------------------------------------------------

def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_counts(_log(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.top_routes(_log(spark, tables_dir), k=10)


def route_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_month_counts(_log(spark, tables_dir))


def country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.country_traffic(_log(spark, tables_dir))


def route_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_cube(_log(spark, tables_dir))


def country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.country_spellings(_log(spark, tables_dir))


def distinct_countries_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.distinct_countries_per_passenger(_log(spark, tables_dir))


def first_visit_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.first_visit_per_country(_log(spark, tables_dir))


def uk_entries_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.uk_entries_per_month(_log(spark, tables_dir))


def connecting_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.connecting_legs(_log(spark, tables_dir))


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.round_trips(_log(spark, tables_dir))


# --- data quality -----------------------------------------------------------

def log_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schemas.log_schema_check(spark, _log(spark, tables_dir))


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_format_profile(_log(spark, tables_dir))


def dedup_flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_flight_log(_log(spark, tables_dir))


def duplicate_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_log_records(_log(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_records(_log(spark, tables_dir), max_days=7)


def log_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.log_column_profile(_log(spark, tables_dir))


def daily_log_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_log_arrivals(_log(spark, tables_dir), max_days=7)


def quarantine_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean and quarantine tables, then reads both back as one result."""
    base = work_area(spark, "quarantine")
    quality.write_quarantine(_log(spark, tables_dir), f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").selectExpr("seq", "copies", "CAST(NULL AS STRING) AS reason")
    held = spark.read.parquet(f"{base}/quarantine").select("seq", "copies", "reason")
    return clean.unionByName(held)


def repair_flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the repaired log as a table of its own, then reads it back."""
    return replace_table(quality.repair_flight_log(_log(spark, tables_dir)), work_area(spark, "repaired_log"))


def monthly_figures_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.monthly_figures_as_known(_log(spark, tables_dir))


def log_to_dated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the year/month-partitioned table, then reads it back."""
    path = work_area(spark, "dated_log")
    quality.write_dated_table(_log(spark, tables_dir), path)
    return spark.read.parquet(path).select(
        "seq", "passengerId", "flightId", "from", "to", "day", "received_at", "year", "month"
    )


def passengers_without_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.passengers_without_names(_log(spark, tables_dir), read_passengers(spark, tables_dir))


def passengers_without_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.passengers_without_flights(_log(spark, tables_dir), read_passengers(spark, tables_dir))


def duplicate_passenger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_passenger_ids(read_passengers(spark, tables_dir))


# --- passenger table --------------------------------------------------------

def passenger_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.passenger_change_history(read_passenger_updates(spark, tables_dir))


def passenger_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the merged passenger table, then reads it back."""
    return passengers.write_passenger_merge(
        read_passengers(spark, tables_dir), read_passenger_updates(spark, tables_dir), work_area(spark, "passengers_merged")
    )


def erase_deleted_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the log without deleted passengers, then reads it back."""
    return passengers.write_erased_log(
        _log(spark, tables_dir), read_passenger_updates(spark, tables_dir), work_area(spark, "erased_log")
    )


def records_with_names_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.records_with_names_then(
        _log(spark, tables_dir), read_passengers(spark, tables_dir), read_passenger_updates(spark, tables_dir)
    )


def passengers_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.passengers_as_of(
        read_passengers(spark, tables_dir), read_passenger_updates(spark, tables_dir), "2022-01-01 00:00:00"
    )


# --- estimates --------------------------------------------------------------

def approx_passengers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_passengers_per_month(_log(spark, tables_dir))


def approx_daily_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_passengers(_log(spark, tables_dir))


def approx_top_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_flyers(_log(spark, tables_dir), k=100)


def approx_flight_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_flight_count_quantiles(_log(spark, tables_dir))


# --- CSV exports ------------------------------------------------------------

def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.csv_header_check(read_export_lines(spark, tables_dir))


def ingest_flight_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows of the export files; the rejected files are listed in the session's work area."""
    return exports.ingest(read_export_lines(spark, tables_dir), "flights", work_area(spark, "rejected-flight-files"))


def ingest_passenger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger rows of the export files; the rejected files are listed in the session's work area."""
    return exports.ingest(read_export_lines(spark, tables_dir), "passengers", work_area(spark, "rejected-passenger-files"))


# --- the report job ---------------------------------------------------------

def report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the five reports on the folder's tables into a fresh output folder."""
    from aerotrail.sources.tables import FLIGHT_LOG, PASSENGERS, table_path

    return reports.run_reports(
        spark,
        table_path(tables_dir, FLIGHT_LOG),
        table_path(tables_dir, PASSENGERS),
        work_area(spark, "reports"),
        more_than=3,
        start="2022-01-01",
        end="2022-12-31",
    )


def export_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the five reports on the folder's export lines into a fresh output folder."""
    return reports.run_export_reports(read_export_lines(spark, tables_dir), work_area(spark, "export-reports"))
