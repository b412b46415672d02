"""Estimates stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from aerotrail.plans import approx, companions
from aerotrail.sources.tables import read_flight_log
from aerotrail.plans.common import flown_rows
from tests import support


@pytest.fixture(scope="module")
def flights(spark):
    return read_flight_log(spark, support.tables_dir("sf0.01"))


def test_passengers_per_month_within_5_percent(flights):
    est = {(r.year, r.month): r.passengers_est for r in approx.approx_passengers_per_month(flights).collect()}
    exact = {
        (r.year, r.month): r.n
        for r in flown_rows(flights).groupBy("year", "month").agg(F.countDistinct("passengerId").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_passengers_within_5_percent(flights):
    est = {r.day: r.passengers_est for r in approx.approx_daily_passengers(flights).collect()}
    exact = {
        r.day: r.n for r in flown_rows(flights).groupBy("day").agg(F.countDistinct("passengerId").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_flyers_bounds(flights):
    exact = {
        r.passengerId: r.n
        for r in flights.where("passengerId IS NOT NULL").groupBy("passengerId").agg(F.count("flightId").alias("n")).collect()
    }
    ordered = sorted(exact.values(), reverse=True)
    c = ordered[99]
    got = {r.passengerId: r.flights_est for r in approx.approx_top_flyers(flights, 100).collect()}
    assert len(got) <= 100
    assert all(p in got for p, n in exact.items() if n >= 1.05 * c)
    assert all(exact[p] >= 0.95 * c and abs(v - exact[p]) <= 0.02 * exact[p] for p, v in got.items())


def test_quantiles_within_rank_error(flights):
    counts = sorted(
        r.n for r in flights.where("passengerId IS NOT NULL").groupBy("passengerId").agg(F.count("flightId").alias("n")).collect()
    )
    n = len(counts)
    for r in approx.approx_flight_count_quantiles(flights).collect():
        ranks = [i for i, v in enumerate(counts, start=1) if v == r.flights]
        assert ranks and any(abs(i - r.q * n) <= 0.01 * n for i in ranks), (r.q, r.flights)


def test_distinct_pairs_within_5_percent(spark):
    flights = read_flight_log(spark, support.tables_dir("sf0.001"))
    exact = companions.pair_totals(flights).count()
    est = companions.approx_distinct_pairs(flights).first().pairs_est
    assert abs(est - exact) <= 0.05 * exact
