"""Mix sources to target weights by apportioning equal blocks of words.

Blocks are allocated by the Sainte-Laguë method (highest quotients), first to
the sources in proportion to their targets, then within each source to its
shards. Each shard then takes its quota from its own documents: they lie on a
circle in seeded order, and the quota is the stretch of that many blocks from a
seeded start, going round again where the quota exceeds the shard. So whole
documents are taken but for two at the ends of a stretch, and every repeated
document has been taken once before any is taken twice more.

One row per source reaches Spark's driver program; shards and documents don't.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrail.llm.common import fresh_name, send_library, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 4096
MOST_REPEATS = 3


def highest_quotients(votes: Sequence[float], seats: int) -> np.ndarray:
    """Allocate ``seats`` by the quotients votes / (2 * seats held + 1); ties go to the earlier party.

    The start, rounding votes at a divisor that cannot give too many seats, is a
    state the method passes through; only the last few seats are dealt singly.
    """
    v = np.asarray(votes, float)
    total = v.sum()
    held = np.zeros(len(v), np.int64)
    if total <= 0 or seats <= 0:
        return held
    rate = max(seats - np.count_nonzero(v) / 2 - 1e-6 * seats, 0) / total
    if rate > 0:
        held = np.floor(v * rate + 0.5).astype(np.int64)
        held[v == 0] = 0
    queue = [(-v[i] / (2 * held[i] + 1), i) for i in np.flatnonzero(v)]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        i = queue[0][1]
        held[i] += 1
        heapq.heapreplace(queue, (-v[i] / (2 * held[i] + 1), i))
    return held


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size; excess is shared again by weight."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, free, left = np.zeros(len(size)), np.ones(len(size), bool), size.sum()
    while free.any():
        share = left * weight[free] / weight[free].sum()
        over = share > most * size[free]
        if not over.any():
            target[free] = share
            break
        full = np.flatnonzero(free)[over]
        target[full] = most * size[full]
        free[full] = False
        left = size.sum() - target[~free].sum()
    return target


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = BLOCK_WORDS,
    shard_documents: int = SHARD_DOCUMENTS,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of every document.

    ``weights`` go to the sources in code-point order, null last, repeating.
    Returns a row per input row: its id, ``source``, ``size`` (words), its
    source's ``source_size`` and ``target``, ``taken`` (words with repeats), and
    what that is: the whole text ``passes`` times, ``ahead`` words from word
    ``first`` on, and ``around`` words from the text's start. A null or blank text has size 0 and is never taken. Rows that repeat an
    id are separate documents. No document is taken more than three times.
    """
    spark = docs.sparkSession
    send_library(spark)
    sized = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).toPandas()
    names = [None if x is None or x is pd.NA or x != x else x for x in sources["source"]]
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    sources = sources.iloc[order].reset_index(drop=True)
    names = [names[i] for i in order]
    target = target_sizes(sources["source_size"], [weights[i % len(weights)] for i in range(len(names))])
    quotas = highest_quotients(target, round(float(target.sum()) / block_words))
    plan = spark.createDataFrame(
        [
            (name, int(size), float(t), int(q), max(1, -(-int(n) // shard_documents)))
            for name, size, n, t, q in zip(names, sources["source_size"], sources["documents"], target, quotas, strict=True)
        ],
        "source string, source_size long, target double, quota long, shards long",
    )
    placed = (
        sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"]))  # a row per source
        .drop(plan["source"])
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")))
    )

    def shard_quotas(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("shard")
        return cells.assign(blocks=highest_quotients(cells["words"].to_numpy(), int(cells["quota"].iloc[0])))

    cells = placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("quota").alias("quota"))
    cells = cells.groupBy("source").applyInPandas(
        shard_quotas, "source string, shard long, words long, quota long, blocks long"
    )
    cells = cells.select(F.col("source").alias("of"), F.col("shard").alias("part"), "words", "blocks")
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    near = F.col("begin") + F.col("size")
    start = F.pmod(F.xxhash64("source", "shard", F.lit(seed + 2)), F.greatest(F.col("words"), F.lit(1)))

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.least(near, high) - F.greatest(F.col("begin"), low), F.lit(0))

    return (
        placed.withColumn("begin", F.sum("size").over(line) - F.col("size"))
        .join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
        .withColumn("take", F.least(F.col("blocks") * block_words, MOST_REPEATS * F.col("words")))
        .withColumn("passes", F.when(F.col("words") > 0, F.floor(F.col("take") / F.col("words"))).otherwise(0).cast("long"))
        .withColumn("rest", F.col("take") - F.col("passes") * F.col("words"))
        .withColumn("start", start)
        .withColumn("stop", F.col("start") + F.col("rest"))
        .withColumn("ahead", overlap(F.col("start"), F.col("stop")))
        .withColumn("around", overlap(F.lit(0), F.col("stop") - F.col("words")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("passes") * F.col("size") + F.col("ahead") + F.col("around")).alias("taken"),
            F.when(F.col("size") > 0, F.col("passes")).otherwise(0).alias("passes"),
            F.when(F.col("ahead") > 0, F.greatest(F.col("start") - F.col("begin"), F.lit(0))).otherwise(0).alias("first"),
            "ahead",
            "around",
        )
    )


def source_mix(docs: DataFrame) -> DataFrame:
    """The standard mix: weights 5, 2, 1 over the sources in order, as large as the corpus."""
    return mix_sources(docs, (5, 2, 1)).select("doc_id", "size", "source_size", "target", "taken", "source")


@F.pandas_udf(T.StringType())
def _stretch(text: pd.Series, first: pd.Series, ahead: pd.Series, around: pd.Series) -> pd.Series:
    """The words of a text from ``first`` on, ``ahead`` of them, then ``around`` from its start."""

    def cut(t: str | None, begin: int, n: int, again: int) -> str | None:
        if t is None:
            return None
        spans = [m.span() for m in re.finditer(WORD, t)]
        parts = [(begin, begin + n), (0, again)]
        return "\n".join(t[spans[a][0] : spans[b - 1][1]] for a, b in parts if b > a)

    return pd.Series([cut(*x) for x in zip(text, first, ahead, around, strict=True)], dtype=object)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each time a text is taken.

    A text that a shard's stretch only touches gives a row with the words taken,
    white space between them kept. ``n_chars``, if there is such a column, is
    set to the length of the row's text. Rows alike in ``doc_id`` and number of
    words are taken alike.
    """
    names = docs.columns
    mix = mix_sources(docs, weights)
    taken = mix.where(F.col("taken") > 0).groupBy("doc_id", "size")
    taken = taken.agg(*(F.max(c).alias(c) for c in ("passes", "first", "ahead", "around")))
    share = taken.select(F.struct("*").alias(mark := fresh_name("mix", names)))
    size = F.regexp_count(F.col("text"), F.lit(WORD))

    def got(field: str) -> Column:
        return F.col(mark)[field]

    partial = (got("ahead") + got("around")).between(1, got("size") - 1)
    whole = got("passes") + F.when(got("ahead") + got("around") == got("size"), 1).otherwise(0)
    piece = _stretch(F.when(partial, F.col("text")), got("first"), got("ahead"), got("around"))
    joined = docs.join(share, F.col("doc_id").eqNullSafe(got("doc_id")) & (size == got("size")))
    texts = F.concat(F.array_repeat("text", whole.cast("int")), F.when(partial, F.array(piece)).otherwise(F.array()))
    out = joined.withColumn("text", F.explode(texts))
    if "n_chars" in names:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*names)
