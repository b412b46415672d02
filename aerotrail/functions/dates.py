"""The flight-date rule.

The log stores dates as free text. A row has a *day* only when its text is
exactly ``yyyy-MM-dd`` with a month 01-12 and a day 01-31; a day past the end
of its month (``2022-02-30``) means that month's last day. Anything else --
unpadded parts, slashes, a time suffix, padding, ``N/A``, empty or null --
has no day. The rule is a pure column expression, so it stays inside
whole-stage codegen and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_shaped(text: Column) -> Column:
    """Exactly four digits, a dash, two digits, a dash, two digits.

    Length and dash positions are checked directly and the digits by deleting
    them (``translate``) and finding only the two dashes left: no regular
    expression runs per row.
    """
    return (
        (F.length(text) == 10)
        & (F.substring(text, 5, 1) == F.lit("-"))
        & (F.substring(text, 8, 1) == F.lit("-"))
        & (F.translate(text, "0123456789", "") == F.lit("--"))
    )


def flight_day(date: str | Column = "date") -> Column:
    """Day of a date text under the flight-date rule, null when it has none.

    For a text of the exact shape, Spark's date cast gives the day of every
    real calendar date; a null cast then means an impossible date, which is
    the month's last day when month and day are in range.
    """
    text = _col(date)
    month = F.substring(text, 6, 2).cast("int")
    day_no = F.substring(text, 9, 2).cast("int")
    month_end = F.last_day(F.make_date(F.substring(text, 1, 4).cast("int"), month, F.lit(1)))
    clamped = F.when(month.between(1, 12) & day_no.between(1, 31), month_end)
    return F.when(_iso_shaped(text), F.coalesce(text.try_cast("date"), clamped))


def date_class(date: str | Column = "date") -> Column:
    """``valid``, ``past_month_end``, ``malformed`` or ``null`` for a date text."""
    text = _col(date)
    day = flight_day(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(day.isNull(), F.lit("malformed"))
        .when(F.dayofmonth(day) == F.substring(text, 9, 2).cast("int"), F.lit("valid"))
        .otherwise(F.lit("past_month_end"))
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int")
    )


def days_late(day: str | Column, received_at: str | Column) -> Column:
    """Whole days from a flight day to the UTC date its record reached the log."""
    return F.datediff(utc_date(received_at), _col(day))
