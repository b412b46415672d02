"""Toxicity scores on made-up texts whose insults are invented words."""

import random

from pyspark.sql import functions as F

from aerotrail.llm import toxicity

DOCS = "doc_id long, text string, mean int, label int, key int"


def made_up(n, toxic, rng):
    """Prose of random syllables; toxic texts hold words of one invented family of insults."""
    parts = ["ta", "ri", "mo", "len", "sa", "ko", "vi", "du"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
    if toxic:
        for at in range(0, n, 25):
            words[at] = "zgrubb" + rng.choice(parts)
    return " ".join(words)


def corpus(spark, n=400):
    rng = random.Random(1)
    rows = [(2**60 + i, made_up(rng.randint(20, 200), i % 4 == 0, rng), 7, 7, 7) for i in range(n)]
    odd = [(None, "zgrubbta", 7, 7, 7), (-1, None, 7, 7, 7), (-2, "", 7, 7, 7), (-3, "x" * 300_000, 7, 7, 7), (-4, "\n" * 300_000, 7, 7, 7)]
    labels = [(2**60 + i, int(i % 4 == 0)) for i in range(n)] + [(None, 1), (-9, 1), (2**60, None), (2**60 + 1, 5)]
    return spark.createDataFrame(rows + odd, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_unseen_documents_are_told_apart_and_odd_rows_get_a_score(spark):
    docs, labels = corpus(spark)
    scores = toxicity.toxicity_scores(docs, labels)
    got = scores.join(labels.where(F.col("toxic").isin(0, 1)), "doc_id", "left").toPandas()
    assert len(got) == 405 and got["score"].between(0, 1).all()
    unseen = got[got["held_out"] & got["toxic"].notna()]
    assert len(unseen) > 50 and (unseen["predicted"] == unseen["toxic"]).mean() >= 0.97
    empty = docs.where("doc_id in (-1, -2, -4)").select("doc_id")
    assert {r["predicted"] for r in scores.join(empty, "doc_id").collect()} == {0}


def test_joins_score_as_tasks_do(spark):
    docs, labels = corpus(spark, 200)
    repeated = docs.union(docs.limit(3))
    sent = toxicity.fit_toxicity(docs, labels)
    joined = toxicity.fit_toxicity(docs, labels, sent_sequences=0)
    a = toxicity.score_toxicity(repeated, sent).orderBy("doc_id", "text").toPandas()
    b = toxicity.score_toxicity(repeated, joined).orderBy("doc_id", "text").toPandas()
    assert list(a.columns) == ["doc_id", "text", "mean", "label", "key", "score"] == list(b.columns)
    assert len(a) == len(b) == 208 and (a["score"] - b["score"]).abs().max() < 1e-6


def test_discounted_counts_back_off_to_shared_ones(spark):
    texts = [("same words here", 1)] * 2 + [("same words here", 0)] * 2 + [("zap", 1)] * 2 + [("zip", 1)] * 3
    counted = spark.createDataFrame(texts, "text string, label int")
    found = {r["seq"]: r["ratio"] for r in toxicity._toxic_evidence(counted, counted).collect()}
    # only what three toxic documents hold outlives the discount of two
    assert set(found) == {" z", " zi", " zip", " zip "} and all(v > 0 for k, v in found.items() if k in (" z", " zi"))


def test_without_labels_or_documents(spark):
    docs, labels = corpus(spark, 20)
    scores = toxicity.toxicity_scores(docs, labels.limit(0)).toPandas()["score"]
    assert (scores == 0.5).all()
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
