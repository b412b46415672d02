import datetime as dt

from pyspark.sql import functions as F

from aerotrail.functions.dates import date_class, days_late, flight_day, utc_date

D = dt.date

CASES = [
    ("2022-03-05", D(2022, 3, 5), "valid"),
    ("2022-02-30", D(2022, 2, 28), "past_month_end"),
    ("2024-02-30", D(2024, 2, 29), "past_month_end"),
    ("2022-04-31", D(2022, 4, 30), "past_month_end"),
    ("2022-12-31", D(2022, 12, 31), "valid"),
    ("2022-3-5", None, "malformed"),
    ("05/03/2022", None, "malformed"),
    ("2022-03-05 10:00", None, "malformed"),
    (" 2022-03-05", None, "malformed"),
    ("2022-13-01", None, "malformed"),
    ("2022-00-10", None, "malformed"),
    ("2022-01-32", None, "malformed"),
    ("2022-01-00", None, "malformed"),
    ("2022-01-01\n", None, "malformed"),
    ("", None, "malformed"),
    ("N/A", None, "malformed"),
    (None, None, "null"),
]


def test_flight_day_and_class(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "date string")
    got = df.select("date", flight_day("date").alias("day"), date_class("date").alias("cls")).collect()
    assert [(r.day, r.cls) for r in got] == [(c[1], c[2]) for c in CASES]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 1, 23, 30),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = df.select(utc_date("ts").alias("d")).first().d
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        again = df.select(utc_date("ts").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == again == D(2022, 1, 1)


def test_days_late(spark):
    df = spark.createDataFrame([(D(2022, 1, 1), dt.datetime(2022, 1, 9, 0, 5))], "day date, ts timestamp")
    assert df.select(days_late(F.col("day"), "ts").alias("n")).first().n == 8
