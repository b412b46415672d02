"""Column-block clustering against the same rounds on whole vectors in numpy."""

import hashlib

import numpy as np
import pytest

from aerotrail.llm import centroids


def whole_rounds(ids, vectors, k, rounds):
    x = np.floor(1024 * vectors).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centres = x[first].copy()
    for last in [*[False] * rounds, True]:
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in range(len(centres)) if not last else ():
            if (cluster == c).any():
                centres[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, distance.min(axis=1), centres


@pytest.mark.parametrize("blocks", [1, 3])
def test_equals_rounds_on_whole_vectors(spark, blocks, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK", 100)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((700, 10)).round(2)
    x[:250] = x[0]  # many equal vectors: clusters that stay empty, and ties
    ids = [2**60 + i for i in range(700)]
    odd = [None, [], [1.0] * 9, [float("nan")] * 10, [1.0] * 9 + [float("inf")], [None] + [1.0] * 9]
    rows = [*zip(ids, x.tolist(), strict=True), *((i, v) for i, v in enumerate(odd))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = centroids.cluster_vectors(table, clusters=6, rounds=4, width=10, blocks=blocks).toPandas().sort_values("vec_id")
    cluster, distance, centres = whole_rounds(ids, x, 6, 4)
    assert got["vec_id"].tolist() == ids
    assert got["cluster"].tolist() == cluster.tolist() and got["distance"].tolist() == distance.tolist()
    assert set(got["inertia"]) == {distance.sum()}
    for c, rows in got.groupby("cluster"):
        assert set(rows["cluster_inertia"]) == {distance[cluster == c].sum()}
        assert rows["centroid"].iloc[0].tolist() == centres[c].tolist()
        assert set(rows["centroid_sha256"]) == {hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()}


def test_null_ids_few_vectors_and_none(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (2**60 + 1, [5.0, 5.0])], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(table, width=2, blocks=2).collect()
    assert {(r["vec_id"], r["distance"]) for r in got} == {(None, 0), (2**60 + 1, 0)}
    assert centroids.cluster_vectors(table.limit(0), width=2, blocks=2).count() == 0
