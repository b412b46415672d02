"""Worked examples for the five travel reports, including the awkward rows."""

import datetime as dt

from aerotrail.plans import activity, companions

from tests.helpers import log, names, rows

PEOPLE = [(1, "Mira", "Okafor"), (2, "Tomas", "Berg"), (3, "Lucia", "Haddad")]


def both(a, b, flight, frm, to, date):
    return [(a, flight, frm, to, date), (b, flight, frm, to, date)]


def test_flights_per_month_basic(spark):
    weekly = [(p, 77, "NO", "SE", f"2022-07-{day}") for day in ("05", "12", "19") for p in range(40)]
    single = [(5, 78, "SE", "NO", "2022-11-30"), (6, 78, "SE", "NO", "2022-11-30")]
    assert rows(activity.flights_per_month(log(spark, single + weekly))) == [(7, 3), (11, 1)]


def test_flights_per_month_reused_ids_and_years(spark):
    fl = log(spark, [(1, 7, "FR", "US", "2017-01-01"), (1, 7, "FR", "US", "2017-01-02"),
                     (1, 8, "FR", "US", "2018-01-01")])
    assert rows(activity.flights_per_month(fl)) == [(1, 3)]


def test_flights_per_month_bad_dates(spark):
    fl = log(spark, [(1, 1, "FR", "US", "2017-03-01"), (1, 2, "FR", "US", "2017-3-1"),
                     (1, 3, "FR", "US", "junk"), (1, 4, "FR", "US", None),
                     (1, 5, "FR", "US", "2017-02-30"), (1, None, "FR", "US", "2017-02-01")])
    assert rows(activity.flights_per_month(fl)) == [(2, 1), (3, 1)]


def test_frequent_flyers_basic(spark):
    trips = {2: 6, 3: 1, 1: 4}
    fl = log(spark, [(p, 10 * p + i, "PL", "CZ", "2022-05-09") for p, n in trips.items() for i in range(n)])
    got = rows(activity.frequent_flyers(fl, names(spark, PEOPLE), k=2))
    assert got == [(2, 6, "Tomas", "Berg"), (1, 4, "Mira", "Okafor")]


def test_frequent_flyers_cut_before_names(spark):
    # passenger 9 has no name row: it takes a slot and yields nothing
    fl = log(spark, [(9, 1, "FR", "US", "2017-01-01"), (9, 2, "US", "FR", "2017-01-02"),
                     (2, 3, "FR", "US", "2017-01-03"), (1, 3, "FR", "US", "2017-01-03")])
    assert rows(activity.frequent_flyers(fl, names(spark, PEOPLE), k=2)) == [(1, 1, "Mira", "Okafor")]


def test_frequent_flyers_copies_and_null_flights(spark):
    fl = log(spark, [(1, 1, "FR", "US", "2017-01-01"), (1, 1, "FR", "US", "2017-01-01"),
                     (1, None, "FR", "US", "2017-01-02"), (2, None, "FR", "US", "2017-01-02")])
    got = rows(activity.frequent_flyers(fl, names(spark, PEOPLE)))
    assert got == [(1, 2, "Mira", "Okafor"), (2, 0, "Tomas", "Berg")]


def test_frequent_flyers_duplicate_name_rows(spark):
    fl = log(spark, [(1, 1, "FR", "US", "2017-01-01")])
    people = names(spark, [(1, "Mira", "Okafor"), (1, "Mira", "Okafour")])
    assert rows(activity.frequent_flyers(fl, people)) == [(1, 1, "Mira", "Okafor"), (1, 1, "Mira", "Okafour")]


def test_flights_together(spark):
    party = sum((both(21, 22, f, "GR", "CY", f"2022-09-1{f}") for f in range(5)), [])
    party += [(23, f, "GR", "CY", f"2022-09-1{f}") for f in range(3)]  # misses two of the five
    assert rows(companions.flights_together(log(spark, party))) == [(21, 22, 5)]


def test_flights_together_threshold_copies_and_date_key(spark):
    three = sum((both(1, 2, f, "FR", "US", f"2017-01-0{f}") for f in (1, 2, 3)), [])
    assert rows(companions.flights_together(log(spark, three))) == []
    copies = [(1, 1, "FR", "US", "2017-01-01")] * 2 + [(2, 1, "FR", "US", "2017-01-01")] * 2
    assert rows(companions.flights_together(log(spark, copies))) == [(1, 2, 4)]
    apart = [(1, 5, "FR", "US", "2017-01-09"), (2, 5, "FR", "US", "2017-01-02")]
    assert rows(companions.flights_together(log(spark, apart), more_than=0)) == []


def test_flown_together_in_range(spark):
    week = sum((both(31, 32, 60 + d, "PT", "ES", f"2022-06-{d}") for d in range(10, 17)), [])
    got = rows(companions.flown_together_in_range(log(spark, week), 3, "2022-06-11", "2022-06-15"))
    assert got == [(31, 32, 5, "2022-06-11", "2022-06-15")]


def test_flown_together_in_range_edges(spark):
    apart = log(spark, [(1, 5, "FR", "US", "2017-01-09"), (2, 5, "FR", "US", "2017-01-02")])
    got = rows(companions.flown_together_in_range(apart, 0, "2017-01-01", "2017-01-31"))
    assert got == [(1, 2, 1, "2017-01-09", "2017-01-09")]
    data = both(1, 2, 1, "FR", "US", "2017-01-01") + both(1, 2, 2, "US", "FR", "2017-01-02")
    data += [(3, 2, "US", "FR", "2017-01-02")] + both(1, 2, 3, "FR", "US", "2017-01-03")
    data += both(1, 2, 4, "US", "FR", "2017-01-04") + both(1, 2, 5, "FR", "US", "junk")
    fl = log(spark, data)
    assert rows(companions.flown_together_in_range(fl, 1, dt.date(2017, 1, 2), dt.date(2017, 1, 3))) == [
        (1, 2, 2, "2017-01-02", "2017-01-03")
    ]
    assert rows(companions.flown_together_in_range(fl, 0, "2017-01-03", "2017-01-01")) == []


def test_flights_together_named(spark):
    data = sum((both(1, 2, f, "FR", "US", f"2017-01-0{f}") for f in (1, 2, 3, 4)), [])
    people = names(spark, [(1, "Ann", "Lee"), (1, "Ann", "Li")])
    got = sorted(rows(companions.flights_together_named(log(spark, data), people)))
    assert got == [(1, "Ann", "Lee", 2, None, None, 4), (1, "Ann", "Li", 2, None, None, 4)]


def test_top_flyers_per_month_keeps_ties(spark):
    data = [(p, p * 10 + i, "FR", "US", "2017-01-05") for p in range(1, 13) for i in range(2)]
    data += [(99, 1, "FR", "US", "2017-01-06")] * 3 + [(98, 1, "FR", "US", "2017-02-30")]
    got = rows(activity.top_flyers_per_month(log(spark, data), k=2))
    want = [(2017, 1, 99, 3, 1), (2017, 2, 98, 1, 1)] + [(2017, 1, p, 2, 2) for p in range(1, 13)]
    assert sorted(got) == sorted(want)
