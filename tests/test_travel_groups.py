"""Travel groups against union-find over the together pairs."""

from collections import defaultdict

from aerotrail.plans import companions
from aerotrail.sources.tables import read_flight_log
from tests import support


def test_travel_groups_match_union_find(spark):
    flights = read_flight_log(spark, support.tables_dir("sf0.001"))
    con = support.duck(support.tables_dir("sf0.001"))
    edges = con.execute(
        """SELECT a.passengerId, b.passengerId FROM flight_log a JOIN flight_log b
           ON a.flightId = b.flightId AND a.date = b.date AND a.passengerId < b.passengerId
           GROUP BY 1, 2 HAVING count(*) > 3"""
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in list(parent):
        groups[find(n)].add(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.passengerId: (r.group_id, r.group_size) for r in companions.travel_groups(flights).collect()}
    assert got == want
