"""Ranked lexical search: each query's best documents, by sequential reads of impact-sorted lists.

1. Documents are reduced to the queries' terms and how often each occurs, with
   the document's length. Corpus statistics are sums over all documents.
2. The reduced documents are dealt into shards. A shard sorts each term's
   documents by impact, the share of a score that the term gives them.
3. Each query reads the lists of its terms from the top, a block at a time, and
   never looks a document up. What a document has gathered is the lower end of
   its score; what unread lists could still add is the upper end. Reading goes on
   until no other document can reach the best ones and their scores are exact,
   ties at the last place included (no-random-access threshold algorithm).
4. The shards' best documents meet in one ranking for each query.

A query's score for a document is the sum over its terms, repeats included, of
``w * ((10**9 * tf) div (1000 * tf + 8 * m))``: ``tf`` occurrences in the document,
a weight ``w`` that falls with the documents that hold the term, and ``m`` that
grows with the document's length. All arithmetic but the weight's logarithm is in
whole numbers, so scores don't depend on the order in which terms are added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrail.llm.common import send_library, stored

BEST = 10
PASS_TERMS = 200_000
SHARD_DOCUMENTS = 1 << 15
FIRST_READ = 256

_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with only A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_TERM_BYTES).split() if text else []


def _query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for query, text in zip(batch["query"], batch["text"], strict=True):
            counts = Counter(terms_of(text))
            yield pd.DataFrame({"query": query, "term": list(counts), "times": list(counts.values())})


def reduce_documents(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc`` (id), ``length``, ``terms`` (positions in the list) and ``tf`` of each document that has a term at all."""
    sent = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = sent.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                counts = Counter(map(position, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(counts)
            columns = [
                batch["doc"],
                pa.array(lengths, pa.int64()),
                pa.array([list(c) for c in found], pa.list_(pa.int32())),
                pa.array([list(c.values()) for c in found], pa.list_(pa.int32())),
            ]
            rows = pa.RecordBatch.from_arrays(columns, ["doc", "length", "terms", "tf"])
            yield rows.filter(pc.greater(rows["length"], 0))

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(reduce, f"doc {kind}, length long, terms array<int>, tf array<int>")


class Shard:
    """Impact-sorted lists of a run of reduced documents."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, documents: int, total_length: int) -> None:
        length = rows["length"].to_numpy()
        terms = rows["terms"].combine_chunks()
        at = np.repeat(np.arange(len(length)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        term = terms.flatten().to_numpy()
        tf = rows["tf"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = 25 + 75 * length * documents // total_length
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[at]))
        order = np.lexsort((-impact, term))
        self.at, self.impact = at[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.size = len(length)
        self.rank = np.empty(self.size, np.int64)  # of the id, among equal scores
        self.rank[pc.sort_indices(rows["doc"], null_placement="at_start").to_numpy()] = np.arange(self.size)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best documents with a score above 0, fewer if there are fewer."""
        begin, end = self.starts[terms], self.starts[terms + 1]
        lower = np.zeros(self.size, np.int64)
        unread = np.ones((len(terms), self.size), bool)  # lists in which a document hasn't been met
        read, step = begin.copy(), FIRST_READ
        open_lists = np.flatnonzero(begin < end)
        bound = np.zeros(len(terms), np.int64)
        while True:
            for i in open_lists:
                to = min(read[i] + step, end[i])
                met = self.at[read[i] : to]
                lower[met] += times[i] * self.impact[read[i] : to]
                unread[i, met] = False
                read[i] = to
            open_lists = open_lists[read[open_lists] < end[open_lists]]
            bound[:] = 0
            bound[open_lists] = times[open_lists] * self.impact[read[open_lists]]
            open_lists = open_lists[bound[open_lists] > 0]  # the rest of such a list adds nothing
            last = np.partition(lower, -k)[-k] if self.size > k else 0
            last = max(int(last), 1)
            near = np.flatnonzero(lower + bound.sum() >= last)  # all that may still be among the best
            missing = bound[open_lists] @ unread[np.ix_(open_lists, near)] if len(open_lists) else np.zeros(len(near), np.int64)
            reach = lower[near] + missing >= last
            if not missing[reach].any():
                near = near[reach]
                chosen = near[np.lexsort((self.rank[near], -lower[near]))[:k]]
                return chosen, lower[chosen]
            step *= 2


def _shards(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _search(docs: DataFrame, asked: pd.DataFrame, query_type: T.DataType, k: int) -> DataFrame:
    """Every shard's best documents for the queries whose ``query``, ``term`` and ``times`` are given."""
    spark = docs.sparkSession
    terms = sorted(set(asked["term"]))
    reduced = stored(reduce_documents(docs, terms), "reduced-documents")
    documents, total = reduced.agg(F.count(F.lit(1)), F.sum("length")).first()
    holding = reduced.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # a row for each of ``terms``
    weights = np.zeros(len(terms), np.int64)
    weights[holding["term"].to_numpy(int)] = [_weight(documents, int(n)) for n in holding["count"]]
    place = {t: i for i, t in enumerate(terms)}
    queries = [
        (query, rows["term"].map(place).to_numpy(), rows["times"].to_numpy(np.int64))
        for query, rows in asked.groupby("query", sort=False)
    ]
    sent = spark.sparkContext.broadcast((weights, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = sent.value
        for rows in _shards(batches, SHARD_DOCUMENTS):
            shard = Shard(rows, weights, documents, total)
            for query, asked_terms, times in queries:
                at, score = shard.best(asked_terms, times, k)
                if len(at):
                    doc = rows["doc"].take(pa.array(at)).combine_chunks()
                    columns = [pa.array([query] * len(at), pa.int64()), doc, pa.array(score, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["query", "doc", "score"])

    kind = docs.schema["doc"].dataType.simpleString()
    return reduced.mapInArrow(search, f"query long, doc {kind}, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    k: int = BEST,
    pass_terms: int = PASS_TERMS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each query's ``k`` best documents.

    Equal scores rank by ascending id, null first. Documents that share no term of
    weight with a query are left out, so it may have fewer rows or none; a null text
    has no terms. Repeated query rows count once, and different texts under one id
    each count as queries of their own, ranked together. The queries' terms are
    sent to tasks ``pass_terms`` at most at a time; more take further passes.
    """
    spark = docs.sparkSession
    send_library(spark)
    corpus = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).cast("string").alias("text")).distinct()
    numbered = stored(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = stored(numbered.select("query", "text").mapInPandas(_query_terms, "query long, term binary, times long"), "query-terms")
    passes = max(1, math.ceil(terms.count() / pass_terms))
    found = None
    for i in range(passes):
        part = terms.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).toPandas()
        part["term"] = part["term"].map(bytes)
        if len(part):
            best = _search(corpus, part, numbered.schema["query"].dataType, k)
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], f"query long, doc {corpus.schema['doc'].dataType.simpleString()}, score long")
    ranked = Window.partitionBy("id").orderBy(F.desc("score"), F.asc_nulls_first("doc"))
    return (
        stored(found, "shard-rankings")
        .join(numbered.select("query", "id"), "query")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select(F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")
    )
