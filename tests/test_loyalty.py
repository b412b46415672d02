"""Passengers over ranges of months, answered from the stored summary."""

import datetime as dt
import random

from aerotrail.plans import loyalty
from tests.helpers import log


def test_any_range_equals_a_distinct_count(spark):
    rng = random.Random(4)
    months = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(30) if i not in (5, 6)] + [dt.date(9999, 12, 1)]
    rows = [(rng.randrange(80), rng.choice([1, 2, None]), "A", "B", rng.choice(months).isoformat()) for _ in range(300)]
    flown = {(p, dt.date.fromisoformat(d)) for p, f, _, _, d in rows if f is not None}

    def passengers(first, last):
        return len({p for p, month in flown if first <= month <= last})

    summary = loyalty.month_summary(log(spark, rows + rows[:50])).cache()
    present = sorted({month for _, month in flown})
    want = {(a, b): passengers(a, b) for a in present for b in present if a <= b}
    got = {(r["first_month"], r["last_month"]): r["passengers"] for r in loyalty.passengers_over_months(summary).collect()}
    assert got == want
    for first, last in ((dt.date(2021, 6, 9), dt.date(2021, 7, 30)), (dt.date(2021, 3, 31), dt.date(2022, 2, 2))):
        assert loyalty.passengers_between(summary, first, last).first()[0] == passengers(first.replace(day=1), last)


def test_no_flights(spark):
    nothing = log(spark, [(None, 1, "A", "B", "2022-01-01")])
    assert loyalty.passengers_over_months(loyalty.month_summary(nothing)).collect() == []
    assert loyalty.returning_flyers(nothing).collect() == []
