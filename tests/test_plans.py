"""Physical plans: pushdown, pruning, no cartesian products, Python only where intended."""

import pytest

from aerotrail.plans import jobs
from tests import support

# analyses whose per-task work is a vectorised pandas scan by design
PANDAS_SCANS = {
    "country_visits", "country_runs", "longest_run", "longest_run_overall", "run_length_histogram",
    "longest_run_normalized", "longest_run_span", "connecting_legs", "passenger_change_history",
    "approx_top_flyers",
}
# analyses that write tables or run several jobs; their plans are checked elsewhere
WRITERS = {"quarantine_log_rows", "log_to_dated_table", "passenger_merge", "report_job", "log_schema_check"}

NAMES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in NAMES if n not in WRITERS])
def test_no_cartesian_product_and_python_only_where_intended(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, support.tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in PANDAS_SCANS:
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_date_range_reaches_the_scan(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        for name in ("flights_between", "flown_together_in_range"):
            plan = plan_text(getattr(jobs, name)(spark, support.tables_dir("sf0.001")))
            assert "GreaterThanOrEqual(date," in plan and "LessThanOrEqual(date," in plan, name
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.flights_per_month(spark, support.tables_dir("sf0.001")))
    assert "ReadSchema: struct<flightId:bigint,date:string>" in plan
    plan = plan_text(jobs.flights_together(spark, support.tables_dir("sf0.001")))
    assert "ReadSchema: struct<passengerId:bigint,flightId:bigint,date:string>" in plan


def test_top_k_is_bounded(spark):
    plan = plan_text(jobs.frequent_flyers(spark, support.tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    plan = plan_text(jobs.top_companions(spark, support.tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_log_rows_are_grouped_without_sorting_or_multiplying(spark):
    for name in ("dedup_flight_log", "duplicate_log_records", "late_records", "daily_log_arrivals", "log_column_profile"):
        plan = plan_text(getattr(jobs, name)(spark, support.tables_dir("sf0.001")))
        assert "SortAggregate" not in plan and "Expand" not in plan, name
