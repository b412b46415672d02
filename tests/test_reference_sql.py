"""Every analysis with reference SQL equals that SQL run in DuckDB on the same tables."""

import pytest

from aerotrail.plans import jobs, reference_sql, reference_sql_names
from tests import support

NAMES = reference_sql_names()
# whole pair lists of the odd set run to a million rows; the smallest scale covers them
LARGE_OUTPUT = {"co_passengers", "co_passengers_any_date"}


def _check(spark, name, scale):
    tables = support.tables_dir(scale)
    con = support.duck(tables)
    got = support.spark_rows(getattr(jobs, name)(spark, tables))
    want = support.sql_rows(con, reference_sql(name))
    support.assert_same_rows(got, want, f"{name}@{scale}")


@pytest.mark.parametrize("name", NAMES)
def test_smallest_scale(spark, name):
    _check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", [n for n in NAMES if n not in LARGE_OUTPUT])
def test_odd_rows(spark, name):
    _check(spark, name, "odd")
