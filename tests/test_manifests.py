"""Passenger lists against lists built in plain Python."""

import datetime as dt

from aerotrail.plans import jobs
from aerotrail.plans.manifests import flight_manifests
from tests import support
from tests.helpers import log, names


def test_names_order_and_seats(spark):
    rows = [(2, 5, "A", "B", "2022-02-30", 1), (2, 5, "A", "B", "2022-02-30", 1), (2, 5, "A", "B", "2022-02-28", 2), (1, 5, "A", "B", "2022-02-28", 3),
            (3, 5, "A", "B", "2022-03-01", 4), (None, 5, "A", "B", "2022-03-01", 5), (3, None, "A", "B", "2022-03-01", 6), (3, 5, "A", "B", "N/A", 7)]
    people = names(spark, [(2, "Zoe", "b"), (2, "Ann", "b"), (2, "Ann", "b"), (2, "Zed", "B"), (2, "Al", None), (3, None, None)])
    got = {(r["flightId"], r["day"]): (r["passengers"], [tuple(e) for e in r["manifest"]]) for r in flight_manifests(log(spark, rows), people).collect()}
    assert got == {
        (5, dt.date(2022, 2, 28)): (2, [(1, None, None, 1), (2, "Al", None, 2), (2, "Zed", "B", 2), (2, "Ann", "b", 2), (2, "Zoe", "b", 2)]),
        (5, dt.date(2022, 3, 1)): (1, [(3, None, None, 1)]),
    }


def test_every_passenger_of_the_log_is_listed(spark):
    tables = support.tables_dir("odd")
    got = jobs.flight_manifests(spark, tables).selectExpr("sum(passengers)", "sum(size(array_distinct(manifest.passengerId)))", "count(*)").first()
    flown = jobs.distinct_flights(spark, tables).select("flightId", "day").distinct()
    assert got[0] == got[1] > 0 and got[2] <= flown.count()
