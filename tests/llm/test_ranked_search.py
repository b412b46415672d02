"""Ranked search against a ranking that scores every document."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from aerotrail.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for query, text in queries:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in c}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores.append((-score, (doc is not None, doc or 0), doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(query, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ÉTÉ", "a1", "名前"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(2**60 + i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(900)]
    docs += [(2**60 + 2000 + i, docs[i % 7][1]) for i in range(40)]  # repeated texts: ties at the cut
    docs += [(None, "w3 w4 w5"), (-1, None), (-2, ""), (-3, "\n" * 200_000), (-4, "w1 " * 50_000), (-5, "q" * 200_000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)]
    queries += [(100, docs[3][1]), (101, None), (102, "nowhere"), (103, "W1, w1; w1")]
    return docs, queries


@pytest.mark.parametrize("limits", [{}, {"k": 3, "pass_terms": 40}])
def test_equals_scoring_every_document(spark, texts, limits, monkeypatch):
    docs, queries = texts
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries + queries[:2], "item_id long, text string")
    got = sorted(tuple(r) for r in ranked_search.rank_documents(table, asked, **limits).collect())
    assert got == every_score(docs, queries, limits.get("k", 10))


def test_lists_are_not_read_to_the_end_without_need(texts):
    """A shard stops early, yet finds what a full read finds."""
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(0)
    n = 20_000
    found = [[0, 1] if i % 2 else [0] for i in range(n)]
    rows = pa.table({
        "doc": pa.array(range(n), pa.int64()),
        "length": pa.array(rng.integers(5, 50, n)),
        "terms": pa.array(found, pa.list_(pa.int32())),
        "tf": pa.array([[int(v) for v in rng.integers(1, 5, len(f))] for f in found], pa.list_(pa.int32())),
    })
    shard = ranked_search.Shard(rows, np.array([5, 3000]), n, int(rows["length"].to_numpy().sum()))
    at, score = shard.best(np.array([0, 1]), np.array([1, 2]), 10)
    whole = np.zeros(n, np.int64)
    for term, times in ((0, 1), (1, 2)):
        part = slice(shard.starts[term], shard.starts[term + 1])
        np.add.at(whole, shard.at[part], times * shard.impact[part])
    best = np.lexsort((np.arange(n), -whole))[:10]
    assert at.tolist() == best.tolist() and score.tolist() == whole[best].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(docs, asked.limit(0)).count() == 0
