"""Aggregates over a long log take more tasks, not larger ones."""

import re

import pytest

from aerotrail.operators import shares
from aerotrail.operators.pairs import meetings
from aerotrail.plans import activity, companions, manifests, quality, routes

ROWS = 60


def flights(spark):
    return spark.range(ROWS).selectExpr(
        "id % 20 AS passengerId", "id % 7 AS flightId", "'FR' AS `from`", "'UK' AS `to`", "'2022-01-0' || (1 + id % 7) AS date",
        "id AS seq", "timestamp'2022-02-01 00:00:00' AS received_at",
    )


def people(spark):
    return spark.createDataFrame([(1, "Ann", "Ash")], "passengerId long, firstName string, lastName string")


def shuffles(df):
    """The columns and number of tasks of each shuffle that a query asks for."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    found = re.findall(r"RepartitionByExpression \[(.*?)\], (\d+)", plan)
    return {(tuple(re.findall(r"(\w+)#", columns)), int(tasks)) for columns, tasks in found}


@pytest.mark.parametrize(
    "query, keys, tasks",
    [
        (activity.passenger_activity_span, ("passengerId", "day"), ROWS),
        (companions.flight_sizes, ("flightId", "date", "passengerId"), ROWS),
        (companions.co_passengers, ("flightId", "date", "_bucket"), ROWS),
        (routes.first_visit_per_country, ("passengerId", "country"), 2 * ROWS),
        (lambda log: manifests.flight_manifests(log, people(log.sparkSession)), ("flightId", "day", "passengerId"), ROWS),
        (quality.repair_flight_log, ("flightId",), ROWS),
    ],
)
def test_rows_are_dealt_by_their_number(spark, monkeypatch, query, keys, tasks):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 1)
    assert (keys, tasks) in shuffles(query(flights(spark)))


def test_pairs_are_dealt_by_their_number(spark):
    rows = spark.range(30).selectExpr("1L AS g", "id AS m")
    met = meetings(rows, ["g"], "m", tasks_per_partition=1, pairs_per_task=5)
    assert met.rdd.getNumPartitions() == 30 * 29 // 2 // 5
    assert met.count() == 30 * 29 // 2


def test_pairs_of_a_date_range_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(companions, "DEFAULT_PAIRS_PER_TASK", 2)
    log = spark.range(30).selectExpr("id AS passengerId", "1L AS flightId", "'2022-01-01' AS date")
    assert (("member_1", "member_2"), 218) in shuffles(companions.flown_together_in_range(log))
