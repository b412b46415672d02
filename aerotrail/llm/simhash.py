"""Near-duplicate texts by SimHash, with pigeonring filtering of candidate pairs.

A fingerprint is cut into as many segments as differing bits are allowed plus
one, arranged in a ring. If two fingerprints differ in at most ``bits`` bits,
some segment starts a chain around the ring in which the first l segments differ
in no more than l * bits / segments bits together, for every l. So each
fingerprint is filed once per segment under that segment's value (the first
budget is zero), partners are looked up by the next segment within its budget,
and only pairs whose chain stays within all budgets reach the full comparison.
No pair within the limit is lost.

Equal fingerprints are compared once. A task passes on at most one link per
fingerprint, to the group it belongs to there, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrail.llm.common import fresh_name, merge_linked, send_library, stored, whole_groups
from aerotrail.operators.components import connected_components

SEED = 42
HASH_BLOCK = 1 << 16
PAIR_BLOCK = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        bits = np.unpackbits(hashes[at : at + HASH_BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n).view(">u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed long, for every row."""

    @F.pandas_udf("long")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    send_library(docs.sparkSession)
    return docs.select(F.col(doc_id).alias("doc_id"), scan(F.col(text).cast("string")).alias("fingerprint"))


def segment_bounds(bits: int) -> list[int]:
    """Where each segment of the 64 bits begins, and 64."""
    return [round(64 * i / (bits + 1)) for i in range(bits + 2)]


def _linked_in_block(values: np.ndarray, segment: int, bits: int) -> np.ndarray:
    """For each of the distinct fingerprints, sorted by ring from ``segment``, the position of its group's first."""
    bounds = segment_bounds(bits)
    count = bits + 1
    width = bounds[segment + 1] - bounds[segment]
    following = (segment + 1) % count
    next_width = bounds[following + 1] - bounds[following]
    turned = (values << np.uint64(bounds[segment])) | (values >> np.uint64((64 - bounds[segment]) % 64)) if segment else values
    key = turned >> np.uint64(64 - width - next_width)
    budgets = [(length * bits) // count for length in range(1, count + 1)]
    root = np.arange(len(values))
    order = np.argsort(key, kind="stable")
    key = key[order]
    masks = [0] + [sum(1 << b for b in c) for k in range(1, budgets[1] + 1) for c in combinations(range(next_width), k)]
    for mask in masks:
        wanted = key ^ np.uint64(mask)
        low, high = np.searchsorted(key, wanted, "left"), np.searchsorted(key, wanted, "right")
        low = np.maximum(low, np.arange(len(key)) + 1)  # each pair once
        sizes = np.maximum(high - low, 0)
        has = np.flatnonzero(sizes)
        total = np.cumsum(sizes[has])
        at = 0
        while at < len(has):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + PAIR_BLOCK, "right")))
            rows, n = has[at:to], sizes[has[at:to]]
            a = np.repeat(rows, n)
            b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[rows], n)
            a, b = order[a], order[b]
            fresh = root[a] != root[b]
            a, b = a[fresh], b[fresh]
            differ = turned[a] ^ turned[b]
            near = np.ones(len(a), bool)
            passed = 0
            for length, budget in enumerate(budgets, 1):
                s = (segment + length - 1) % count
                passed += bounds[s + 1] - bounds[s]
                near &= np.bitwise_count(differ >> np.uint64(64 - passed)) <= budget
            merge_linked(root, a[near], b[near])
            at = to
    return root


def link_fingerprints(distinct: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``src`` to ``dst`` that connect all fingerprints at ``bits`` or fewer differing bits."""
    bounds = segment_bounds(bits)

    def value(i: int) -> F.Column:
        width = bounds[i + 1] - bounds[i]
        return F.shiftrightunsigned("fingerprint", 64 - bounds[i + 1]).bitwiseAND((1 << width) - 1)

    filed = distinct.select(
        "fingerprint", F.posexplode(F.array(*(value(i) for i in range(bits + 1)))).alias("segment", "value")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(batches, ["segment", "value"]):
            for segment, part in block.groupby("segment"):
                values = part["fingerprint"].to_numpy().view(np.uint64)
                root = _linked_in_block(values, int(segment), bits)
                linked = np.flatnonzero(root != np.arange(len(root)))
                signed = values.view(np.int64)
                yield pd.DataFrame({"src": signed[root[linked]], "dst": signed[linked]})

    return (
        filed.repartition("segment", "value")
        .sortWithinPartitions("segment", "value", "fingerprint")
        .mapInPandas(compare, "src long, dst long")
    )


def simhash_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest id reachable, for every row.

    Null and blank texts have fingerprint zero and link like any other. Rows that
    repeat an id stay; a group whose ids are all null has a null component.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle), "simhash")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(link_fingerprints(distinct, bits))
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_digest(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group, by three-word shingles and three bits."""
    return simhash_groups(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One document of every near-duplicate group, with its columns as they were.

    It is the one with the smallest id, null last, and then the smallest hash of
    its text. Of rows that repeat both id and text one stays; rows that share
    only their id are judged each by its own text.
    """
    key = fresh_name("row_key", docs.columns)
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64(F.col("text").cast("string"))))
    groups = simhash_groups(keyed, doc_id=key, shingle=shingle, bits=bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(key)).distinct()
    place = fresh_name("place", docs.columns)
    repeats = Window.partitionBy(key).orderBy(F.lit(0))
    return keyed.join(first, key, "left_semi").withColumn(place, F.row_number().over(repeats)).where(F.col(place) == 1).select(*docs.columns)
