"""Builders for small flight logs used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

LOG = T.StructType(
    [
        T.StructField("passengerId", T.LongType()),
        T.StructField("flightId", T.LongType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

NAMES = T.StructType(
    [
        T.StructField("passengerId", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
    ]
)

BASE_TIME = dt.datetime(2023, 6, 1, 12, 0, 0)


def log(spark, rows, with_seq=True):
    """Rows of (passengerId, flightId, from, to, date[, seq]); seq defaults to the row position."""
    out = []
    for i, r in enumerate(rows):
        seq = r[5] if len(r) > 5 else i + 1
        received = r[6] if len(r) > 6 else BASE_TIME
        out.append((r[0], r[1], r[2], r[3], r[4], seq if with_seq else None, received))
    return spark.createDataFrame(out, LOG)


def names(spark, rows):
    return spark.createDataFrame(rows, NAMES)


def rows(df):
    return [tuple(r) for r in df.collect()]
