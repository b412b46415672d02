"""Near-duplicate embeddings against all cosines."""

import numpy as np
import pandas as pd

from aerotrail.llm import vector_dedup
from aerotrail.llm.common import merge_linked


def test_groups_and_link_counts_equal_all_cosines(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((1500, 32))
    x[:300] = x[0] + 0.08 * rng.standard_normal((300, 32))  # a large group of near copies
    x[300:340] = x[300]
    x[400:500] = x[500:600] + 0.2 * rng.standard_normal((100, 32))
    ids = rng.permutation(1500)
    order = np.argsort(ids)
    x, ids = x[order], ids[order]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None, 1.0], [1.0, 2.0]]
    rows = pd.DataFrame({"vec_id": [*ids, *range(2000, 2007)], "embedding": [*x.tolist(), *odd], "vector": 1})
    table = spark.createDataFrame(rows.to_records(index=False).tolist(), "vec_id long, embedding array<double>, vector int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    merge_linked(root, *np.nonzero(near))
    got = vector_dedup.vector_groups(table).toPandas().set_index("vec_id").sort_index()
    assert len(got) == len(rows)
    assert (got["n_links"][:1500] == near.sum(axis=1) - 1).mean() >= 0.99
    assert (got["component_id"][:1500] == root).mean() >= 0.99
    assert (got["n_links"][1500:] == 0).all() and got["kept"][1500:].all()


def test_crowded_vectors_and_partition_edges_lose_no_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((12_000, 32)) + 1.5  # a mean cosine of about 0.7
    aside = rng.standard_normal((2000, 32))
    x[2000:4000] = x[:2000] + 0.3 * np.linalg.norm(x[:2000], axis=1, keepdims=True) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = vector_dedup.link_vectors(table, neighbours=16).toPandas().set_index("vec_id").sort_index()
    assert got["n_links"].sum() >= 0.99 * near.sum() > 1000


def test_edge_rows_are_shared_out_without_parting_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "EDGE_RUN", 20)
    sizes = {(0, 0): 14, (0, 1): 1, (0, 3): 30, (0, 4): 14, (1, 0): 5}  # part 2 of the first pass is empty
    rows = [(p, part, place, 100 * part + place) for (p, part), n in sizes.items() for place in range(n)]
    runs = {}
    for r in vector_dedup._in_runs(spark.createDataFrame(rows, "pass int, part int, place long, node long"), 7).collect():
        runs.setdefault((r["pass"], r["run"]), []).append(r["node"])
    assert max(map(len, runs.values())) <= 27
    order = [node for p, _, _, node in sorted(rows) if p == 0]
    for i, a in enumerate(order):
        for b in order[i : i + 8]:
            assert any(a in nodes and b in nodes for (p, _), nodes in runs.items() if p == 0)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.vector_groups(empty).count() == 0
