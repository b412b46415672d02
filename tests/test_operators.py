"""The distributed operators against plain-Python models on seeded random data."""

import random
from collections import Counter, defaultdict

import pytest

from aerotrail.operators.components import connected_components
from aerotrail.operators.pairs import meetings, pair_members
from aerotrail.plans import companions
from aerotrail.operators.sequences import neighbour_in_key
from tests.helpers import log

COUNTRIES = ["UK", "FR", "US", "uk", None, "DE"]


def random_log(seed, passengers=12, rows=400):
    rnd = random.Random(seed)
    data = []
    seq = 0
    for _ in range(rows):
        seq += 1
        # passenger 1 is heavy, as the placeholder passenger is
        p = 1 if rnd.random() < 0.35 else rnd.randint(2, passengers)
        if rnd.random() < 0.03:
            p = None
        date = rnd.choice(["2022-01-01", "2022-01-02", "2022-01-03", "2022-1-4", None, "2022-02-30"])
        row = (p, rnd.randint(1, 4), rnd.choice(COUNTRIES), rnd.choice(COUNTRIES), date, seq)
        for _ in range(rnd.choice([1, 1, 1, 2, 5])):
            data.append(row)
    rnd.shuffle(data)
    return data


def model_runs(data, reset="UK"):
    per = defaultdict(list)
    for p, f, a, b, date, seq in data:
        if p is not None and date is not None:
            per[p].append((date, seq, a, b))
    out = {}
    for p, recs in per.items():
        recs.sort(key=lambda r: (r[0], r[1]))
        runs, prev, started = [], None, False
        pos = 0
        for _, _, a, b in recs:
            for v in (a, b):
                pos += 1
                if not runs or v == reset:
                    runs.append([pos, 0, 0])
                runs[-1][1] += 1
                if v != reset and (not started or v != prev):
                    runs[-1][2] += 1
                prev, started = v, True
        out[p] = runs
    return out


@pytest.mark.parametrize("hot_rows", [1, 3, 1000])
def test_pair_members_matches_brute_force(spark, hot_rows):
    rnd = random.Random(hot_rows)
    items = {(rnd.randint(1, 3), rnd.randint(1, 60)) for _ in range(150)}
    df = spark.createDataFrame([(g, m, m * 10) for g, m in items], "g long, m long, w long")
    got = sorted(tuple(r) for r in pair_members(df, ["g"], "m", ["w"], hot_rows=hot_rows, max_fan=7)
                 .select("g", "member_1", "member_2", "w_1", "w_2").collect())
    want = sorted((g, a, b, a * 10, b * 10) for g, a in items for g2, b in items if g == g2 and a < b)
    assert got == want


@pytest.mark.parametrize("batch", [10000, 1, 4])
def test_neighbour_in_key_matches_shift(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    rnd = random.Random(7)
    data = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.choice(["a", "b", None])) for i in range(300)]
    df = spark.createDataFrame(data, "k long, o long, v string")
    for direction in (-1, 1):
        got = {(r.k, r.o): r.n_v for r in neighbour_in_key(df, "k", ["o"], ["v"], direction, "n_", 11).collect()}
        want = {}
        by_key = defaultdict(list)
        for k, o, v in data:
            by_key[k].append((o, v))
        for k, items in by_key.items():
            items.sort()
            for i, (o, _) in enumerate(items):
                j = i + direction
                want[(k, o)] = items[j][1] if 0 <= j < len(items) else None
        assert got == want
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 80), rnd.randint(1, 80)) for _ in range(70)] + [(100 + i, 101 + i) for i in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


@pytest.mark.parametrize("hot_rows", [3, 1000])
def test_pairs_including_a_marked_member(spark, hot_rows):
    rows = [(g, m, (g + m) % 4 == 0) for g in range(5) for m in range(12 - g)]
    df = spark.createDataFrame(rows, "g int, m int, new boolean")
    pairs = pair_members(df, ["g"], "m", ["new"], hot_rows=hot_rows, including="new").collect()
    got = sorted((r.g, *sorted((r.member_1, r.member_2))) for r in pairs)
    want = sorted((g, a, b) for g, a, x in rows for h, b, y in rows if g == h and a < b and (x or y))
    assert got == want


@pytest.mark.parametrize("hot_rows, heavy_rows", [(3, 4), (1000, 4), (1000, 1000)])
def test_meetings_pair_rows_once_in_one_order(spark, hot_rows, heavy_rows):
    """Row pairs of different members, copies included, whichever groups are large or members frequent."""
    rnd = random.Random(5)
    rows = [(rnd.randrange(6), rnd.choice([0, 0, 1, 2, 3, 4, 5])) for _ in range(60)]
    met = meetings(spark.createDataFrame(rows, "g long, m long"), ["g"], "m", hot_rows=hot_rows, heavy_rows=heavy_rows)
    got, orders = Counter(), set()
    for g, a, b, times in met.select("g", "member_1", "member_2", "times").collect():
        got[g, min(a, b), max(a, b)] += times
        orders.add((a, b))
    want = Counter((g, min(a, b), max(a, b)) for i, (g, a) in enumerate(rows) for h, b in rows[:i] if g == h and a != b)
    assert got == want
    assert not orders & {(b, a) for a, b in orders}


def test_pairs_travel_as_lists(spark):
    """A flight's members are shuffled as one list each, not as a row for each pair."""
    log = spark.range(40).selectExpr("id AS passengerId", "1L AS flightId", "'2022-01-01' AS date")
    plan = companions.pair_totals(log)._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):].splitlines()[0]
    assert "Generate explode(_others" in plan.split("RepartitionByExpression")[0]
    assert "member_1" in shuffled


def test_meetings_of_a_small_part_use_few_tasks(spark):
    met = meetings(spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "g long, m long"), ["g"], "m", tasks_per_partition=1)
    assert met.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert met.count() == 3
