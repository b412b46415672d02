"""Toxicity from class-conditional Kneser-Ney models of how words are spelled.

Two character models, one of toxic and one of ordinary documents, predict each
character of a word from up to seven before it. Insults come in many inflected
and invented forms, so whole words would miss most of them.

* Each class counts the documents that hold a character sequence, so a line
  repeated in one document weighs no more than once. An absolute discount is
  taken off every count, and its mass goes to backoff counts that both classes
  share: in how many different surroundings a short sequence occurs in all
  documents, labelled or not. A sequence that too few toxic documents hold has
  nothing left after the discount, so both classes see it alike.
* A toxic document is ordinary prose with a share of toxic words. Each word's
  toxic likelihood is that mixture, and a document is judged by its mean log
  ratio of toxic to ordinary likelihood over its words.
* A logistic curve, fitted on labelled documents that the models did not count,
  turns the mean into a probability.

Counting, discounts and backoff are joins and aggregates; what they gather
grows with the documents. Only sequences with toxic evidence are sent to tasks,
and only while they are few; beyond that, words and sequences meet in joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrail.llm.common import fresh_name, send_library, stored
from aerotrail.llm.quality import held_out_fold

ORDER = 8  # characters in a sequence: the predicted one and those before it
SHARED_ORDER = 4
DISCOUNT = 2
SHARED_DISCOUNT = 0.75
TOXIC_SHARE = 0.01  # of a toxic document's words
SENT_SEQUENCES = 1_000_000
SENT_LABELS = 5_000_000
HELD_WORDS = 300_000
STEPS = 10_000  # of the mean log ratio, in one unit of the calibration table

_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_PUNCTUATION = re.compile(rb"\xe2[\x80\x81].|\xe3\x80.", re.DOTALL)  # U+2000 to U+207F and U+3000 to U+303F


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and characters beyond ASCII, general punctuation aside."""
    if not text:
        return []
    data = text.lower().encode("utf-8", "replace")
    return _PUNCTUATION.sub(b" ", data).translate(_LETTERS).decode().split()


def sequences(word: str, order: int) -> list[str]:
    """Each character of a word, and the end of the word, with up to ``order - 1`` characters before it."""
    framed = f" {word} "
    size = len(framed)
    return [framed[:i] for i in range(2, min(order, size) + 1)] + [framed[i : i + order] for i in range(1, size - order + 1)]


def _seen_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct short sequences of a task's words, with one more character before them."""
    words: set[str] = set()

    def flush() -> pd.DataFrame:
        return pd.DataFrame({"seen": list({s for w in words for s in sequences(w, SHARED_ORDER + 1)})})

    for batch in batches:
        for text in batch["text"]:
            words.update(words_of(text))
            if len(words) >= HELD_WORDS:
                yield flush()
                words.clear()
    if words:
        yield flush()


def _class_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of each class a sequence occurs, counting each word once a document."""
    words = (Counter(), Counter())

    def flush() -> Iterator[pd.DataFrame]:
        for label, counts in enumerate(words):
            totals: Counter[str] = Counter()
            for word, n in counts.items():
                for s in sequences(word, ORDER):
                    totals[s] += n
            if totals:
                yield pd.DataFrame({"seq": list(totals), "label": label, "n": list(totals.values())})
            counts.clear()

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words[label].update(set(words_of(text)))
            if len(words[0]) + len(words[1]) >= HELD_WORDS:
                yield from flush()
    yield from flush()


def _last(column: str, n: int) -> Column:
    return F.substring(column, -n, n)


def _shared_backoff(docs: DataFrame) -> DataFrame:
    """``tail`` (up to SHARED_ORDER characters) and the probability of its last one after the others."""
    seen = docs.select("text").mapInPandas(_seen_sequences, "seen string").distinct()
    tails = stored(seen.groupBy(_last("seen", SHARED_ORDER).alias("tail")).agg(F.count(F.lit(1)).alias("n")), "backoff-counts")
    context = F.expr("left(tail, length(tail) - 1)")
    contexts = tails.groupBy(context.alias("context")).agg(F.sum("n").alias("all_n"), F.count(F.lit(1)).alias("kinds"))
    last = _last("tail", 1)
    single = tails.groupBy(last.alias("last")).agg(F.sum("n").alias("last_n"))
    total = tails.agg(F.sum("n")).first()[0] or 1
    own = F.greatest(F.col("n") - SHARED_DISCOUNT, F.lit(0.0)) / F.col("all_n")
    spare = SHARED_DISCOUNT * F.col("kinds") / F.col("all_n")
    return (
        tails.join(contexts, context == F.col("context"))
        .join(single, last == F.col("last"))
        .select("tail", (own + spare * F.col("last_n") / F.lit(total)).alias("shared"))
    )


def _toxic_evidence(counted: DataFrame, docs: DataFrame) -> DataFrame:
    """``seq`` and ``ratio``: log of toxic over ordinary probability, for sequences that toxic counts support."""
    send_library(docs.sparkSession)
    counts = stored(
        counted.mapInPandas(_class_counts, "seq string, label int, n long")
        .groupBy("seq")
        .agg(*(F.sum(F.when(F.col("label") == i, F.col("n")).otherwise(0)).alias(c) for i, c in enumerate(("ordinary", "toxic")))),
        "class-counts",
    )
    supported = counts.where(F.col("toxic") > DISCOUNT)
    context = F.expr("left(seq, length(seq) - 1)")
    needed = supported.select(context.alias("context")).distinct()
    contexts = counts.withColumn("context", context).join(needed, "context", "left_semi").groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_all") for c in ("ordinary", "toxic")),
        *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_spare") for c in ("ordinary", "toxic")),
    )

    def probability(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0)) + F.col(f"{c}_spare") * F.col("shared")
        return F.when(F.col(f"{c}_all") > 0, own / F.col(f"{c}_all")).otherwise(F.col("shared"))

    return (
        supported.join(contexts, context == F.col("context"))
        .join(_shared_backoff(docs), _last("seq", SHARED_ORDER) == F.col("tail"))
        .select("seq", F.log(probability("toxic") / probability("ordinary")).alias("ratio"))
    )


class WordEvidence(dict):
    """Log ratio of each word's toxic mixture to its ordinary likelihood, kept for the latest words."""

    def __init__(self, ratios: dict[str, float]) -> None:
        self.ratios = ratios

    def __missing__(self, word: str) -> float:
        if len(self) >= HELD_WORDS:
            self.clear()
        ratio = math.fsum(map(self.ratios.get, sequences(word, ORDER), repeat(0.0)))
        value = self[word] = math.log1p(TOXIC_SHARE * math.expm1(min(ratio, 500.0)))
        return value


def _means_in_tasks(docs: DataFrame, ratios: dict[str, float], text: str, mean: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def mean_evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        evidence = WordEvidence(sent.value).__getitem__
        for batch in batches:
            words = map(words_of, batch)
            yield pd.Series([math.fsum(map(evidence, w)) / len(w) if w else 0.0 for w in words], dtype=float)

    return docs.withColumn(mean, mean_evidence(F.col(text).cast("string")))


def _means_by_joins(docs: DataFrame, evidence: DataFrame, text: str, mean: str) -> DataFrame:
    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter((key, w) for key, content in zip(batch["key"], batch["content"], strict=True) for w in words_of(content))
            yield pd.DataFrame({"key": [k for k, _ in counts], "word": [w for _, w in counts], "n": list(counts.values())})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(key, s) for key, word in zip(batch["word_key"], batch["word"], strict=True) for s in sequences(word, ORDER)]
            yield pd.DataFrame(pairs, columns=["word_key", "seq"])

    content = F.col(text).cast("string")
    key = F.sha2(F.coalesce(content, F.lit("")), 256)
    texts = docs.select(key.alias("key"), content.alias("content")).dropDuplicates(["key"])
    words = texts.mapInPandas(count_words, "key string, word string, n long").withColumn("word_key", F.md5("word"))
    words = stored(words, "document-words")
    distinct = words.select("word_key", "word").distinct()
    ratio = distinct.mapInPandas(cut, "word_key string, seq string").join(evidence, "seq")
    value = F.log1p(TOXIC_SHARE * F.expm1(F.least(F.sum("ratio"), F.lit(500.0))))
    values = ratio.groupBy("word_key").agg(value.alias("value"))
    text_key = fresh_name("text_key", docs.columns)
    means = words.join(values, "word_key", "left").groupBy(F.col("key").alias(text_key)).agg(
        (F.sum(F.col("n") * F.coalesce("value", F.lit(0.0))) / F.sum("n")).alias(mean)
    )
    return docs.withColumn(text_key, key).join(means, text_key, "left").drop(text_key).fillna(0.0, [mean])


def _fit_curve(mean: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through label counts at each mean, by Newton steps.

    Half a document of each class at the mean of all keeps it finite without labels.
    """
    centre = float(np.average(mean, weights=toxic + ordinary)) if len(mean) else 0.0
    x = np.append(mean, centre)
    yes, no = np.append(toxic, 0.5), np.append(ordinary, 0.5)
    scale = float(np.sqrt(np.average((x - centre) ** 2, weights=yes + no))) or 1.0
    design = np.c_[(x - centre) / scale, np.ones(len(x))]
    w = np.zeros(2)

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float(yes @ np.logaddexp(0, -z) + no @ np.logaddexp(0, z) + 0.005 * w @ w)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        slope = design.T @ ((yes + no) * p - yes) + 0.01 * w
        step = np.linalg.solve((design.T * ((yes + no) * p * (1 - p))) @ design + 0.01 * np.eye(2), slope)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return w[0] / scale, w[1] - w[0] * centre / scale


@dataclass
class ToxicityModel:
    evidence: DataFrame  # seq, ratio
    sequences: int
    slope: float = 0.0
    offset: float = 0.0
    sent_sequences: int = SENT_SEQUENCES

    def means(self, docs: DataFrame, text: str, mean: str) -> DataFrame:
        """``docs`` and each text's mean evidence, the same by either way of looking it up."""
        if self.sequences <= self.sent_sequences:
            found = self.evidence.toPandas()
            return _means_in_tasks(docs, dict(zip(found["seq"], found["ratio"], strict=True)), text, mean)
        return _means_by_joins(docs, self.evidence, text, mean)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sent_sequences: int = SENT_SEQUENCES,
) -> ToxicityModel:
    """Learn from the ``labels`` (1 toxic, 0 ordinary) of ``docs``.

    Three quarters of the labelled documents, by a hash of their id, are counted
    and the rest fit the curve. Labels that are null, other numbers, or whose id is
    null or in no document teach nothing; without any, every text scores 0.5.
    """
    send_library(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    small = known.count() <= SENT_LABELS  # then texts stay where they are read
    labelled = texts.join(F.broadcast(known) if small else known, "id")
    fits_curve = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(4)) == 0
    evidence = stored(_toxic_evidence(labelled.where(~fits_curve).select("text", "label"), texts), "toxic-evidence")
    model = ToxicityModel(evidence, evidence.count(), sent_sequences=sent_sequences)
    steps = (
        model.means(labelled.where(fits_curve), "text", "mean")
        .groupBy(F.round(F.col("mean") * STEPS).alias("step"))
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("rows"))
        .orderBy("step")
        .toPandas()  # means lie within a few units, so steps are bounded however many documents there are
    )
    toxic = steps["toxic"].to_numpy(float)
    model.slope, model.offset = _fit_curve(steps["step"].to_numpy(float) / STEPS, toxic, steps["rows"].to_numpy(float) - toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic; a null text counts as empty.

    An input column that is named like ``score`` is replaced.
    """
    mean = fresh_name("mean", docs.columns)
    curve = 1 / (1 + F.exp(-(model.slope * F.col(mean) + model.offset)))
    return model.means(docs, text, mean).withColumn(score, curve).drop(mean)


def toxicity_scores(docs: DataFrame, labels: DataFrame, toxic_from: float = 0.3) -> DataFrame:
    """Score every document with a model that never saw the held-out fold's labels."""
    model = fit_toxicity(docs, labels.where(~held_out_fold(F.col("doc_id"))))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxic_from).cast("int").alias("predicted"),
    )
