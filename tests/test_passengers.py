"""The passenger change feed: history, merge and the table at a past instant."""

import datetime as dt

from aerotrail.plans import passengers
from tests import support
from tests.helpers import names

UPDATES = "update_id long, passengerId long, firstName string, lastName string, change string, changed_at timestamp"


def feed(spark):
    # made-up changes; ids 2 and 3 share a timestamp order broken by update_id
    t = dt.datetime(2022, 1, 1, 12)
    return spark.createDataFrame(
        [
            (10, 1, "Ann", "Lee", "upsert", t),
            (11, 1, "Anne", "Lee", " UPSERT", t + dt.timedelta(days=2)),
            (5, 2, "Bo", "Tan", "upsert", t),
            (4, 2, None, None, "delete ", t),
            (7, 4, "Di", "Ng", "upsert", t - dt.timedelta(days=400)),
        ],
        UPDATES,
    )


def test_merge_applies_the_last_change(spark):
    base = names(spark, [(1, "A", "L"), (2, "B", "T"), (3, "C", "W"), (3, "C", "V")])
    got = support.spark_rows(passengers.passenger_merge(base, feed(spark)))
    assert got == [(1, "Anne", "Lee"), (2, "Bo", "Tan"), (3, "C", "V"), (4, "Di", "Ng")]


def test_as_of_ignores_later_changes_and_session_zone(spark):
    base = names(spark, [(1, "A", "L"), (3, "C", "W")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = support.spark_rows(passengers.passengers_as_of(base, feed(spark), "2022-01-02 00:00:00"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(1, "Ann", "Lee"), (2, "Bo", "Tan"), (3, "C", "W"), (4, "Di", "Ng")]


def test_history_links_each_change_to_the_next(spark):
    rows = {r.update_id: r for r in passengers.passenger_change_history(feed(spark)).collect()}
    assert rows[10].valid_to == rows[11].valid_from and rows[11].valid_to is None and rows[11].current
    assert rows[4].change == "delete" and rows[4].valid_to == rows[5].valid_from
    assert rows[5].current and not rows[4].current
