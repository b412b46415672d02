"""Exposure tracing against a day-by-day walk in plain Python."""

import datetime as dt
import random

from aerotrail.plans.exposure import PLACEHOLDER, exposure_trace
from tests.helpers import log


def walk(rows, source=None):
    """Each day in order: who is aboard with someone exposed earlier."""
    aboard = {}
    for p, f, _, _, d, *_ in rows:
        if p not in (None, PLACEHOLDER) and f is not None and d is not None and len(d) == 10:
            aboard.setdefault((dt.date.fromisoformat(d), f), set()).add(p)
    source = source if source is not None else min(p for group in aboard.values() for p in group)
    exposed = {}
    for day, flight in sorted(aboard):
        group = aboard[day, flight]
        if source in group or any(exposed.get(p, day) < day for p in group):
            for p in group - {source}:
                exposed.setdefault(p, day)
    return exposed


def trace(spark, rows, **options):
    return {r["passengerId"]: r["exposed_on"] for r in exposure_trace(log(spark, rows), **options).collect()}


def test_equals_a_walk_through_the_days(spark):
    rng = random.Random(5)
    for people, flights in ((60, 70), (25, 120)):
        rows = []
        for f in range(flights):
            day = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(40))
            group = rng.sample(range(1, people), rng.randint(1, 4)) + [PLACEHOLDER]
            rows += [(p, f % 50, "A", "B", day.isoformat()) for p in group for _ in range(rng.randint(1, 2))]
        rows += [(None, 1, "A", "B", "2022-01-05"), (3, None, "A", "B", "2022-01-05"), (3, 1, "A", "B", None), (3, 1, "A", "B", "N/A")]
        assert trace(spark, rows) == walk(rows) != {}
        assert trace(spark, rows, source=7) == walk(rows, 7)


def test_long_chains_same_day_contacts_and_later_improvements(spark):
    day = [(dt.date(2022, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(30)]
    chain = [(p, i, "A", "B", day[i]) for i in range(12) for p in (i + 1, i + 2)]
    same_day = [(2, 100, "A", "B", day[0]), (50, 100, "A", "B", day[0])]  # 2 was exposed that very day
    # 60 meets the chain late and early; the early meeting is found by a longer chain
    late = [(1, 200, "A", "B", day[25]), (60, 200, "A", "B", day[25]), (13, 201, "A", "B", day[20]), (60, 201, "A", "B", day[20]),
            (60, 202, "A", "B", day[22]), (61, 202, "A", "B", day[22])]
    rows = chain + same_day + late
    got = trace(spark, rows)
    assert got == walk(rows) and 50 not in got and got[61].isoformat() == day[22]


def test_nobody_to_expose(spark):
    assert trace(spark, [(1, 1, "A", "B", "2022-01-01")]) == {} == trace(spark, [(None, 1, "A", "B", None)])
