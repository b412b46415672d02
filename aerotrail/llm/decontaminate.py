"""Find benchmark passages in documents, exact or edited, by CGK embeddings and bit sampling.

The CGK embedding walks over a window's words and writes down the word it
stands on at every step; a random bit of that word decides whether it moves on.
Two windows a few edits apart fall back into step after each edit, so most of
what they write agrees: edit distance has become Hamming distance. Sampling a
few steps of each walk gives a hash that near windows share with known chance,
and walks are repeated until the target recall is reached. Candidates that
share a hash with a benchmark item are checked by their exact edit distance.

Windows have the items' sizes and start at every word of every text. A window
within the allowed edits of an item shares a minimum of word pairs with it (each
edit breaks two at most), so windows below that minimum are skipped before the
walk, which loses nothing. The benchmark is the query set: it is sent to the
tasks in blocks of bounded size, and only verified passages leave them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.llm.common import fresh_name, send_library, stored, with_text_ids
from aerotrail.llm.words import in_pieces, mix, split_words

SIMILARITY = 0.8
LEAST_WORDS = 5
RECALL = 0.99
SAMPLED_STEPS = 2
STEP_AGREEMENT = 0.4  # chance that a step of two windows agrees at the lowest similarity
BITMAP_BITS = 22
BLOCK_WORDS = 1_000_000


def walks(recall: float = RECALL, steps: int = SAMPLED_STEPS, agreement: float = STEP_AGREEMENT) -> int:
    """Hashes of ``steps`` sampled steps each that find a pair with the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**steps))


def most_edits(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


def window_sizes(longest: int) -> np.ndarray:
    """Window lengths a tenth apart; an item is looked for by its first words, as many as the next smaller length."""
    sizes = [LEAST_WORDS]
    while sizes[-1] < longest:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 11 // 10))
    return np.array(sizes)


def _salted(values: np.ndarray, salt: int) -> np.ndarray:
    return mix(values ^ np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64))


def _place(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def sampled_hashes(windows: np.ndarray, repeats: int) -> np.ndarray:
    """``repeats`` hashes of each window, a row of word hashes that ends in zeros where the text ends.

    Each hash samples a walk of its own. Steps are sampled from as many as the
    window has words: half of the way, where edits have thrown the walks apart
    the least.
    """
    count, size = windows.shape
    rng = np.random.default_rng(size)
    steps = np.argsort(rng.random((repeats, size)), axis=1)[:, :SAMPLED_STEPS]
    coins = rng.integers(0, 2**63, (size, repeats), dtype=np.uint64) | np.uint64(1)
    flat = np.ascontiguousarray(windows).ravel()
    at = np.repeat(np.arange(count)[:, None] * size, repeats, axis=1)
    value = np.repeat(np.arange(repeats, dtype=np.uint64)[None, :] * np.uint64(1000) + np.uint64(size), count, axis=0)
    for step in range(int(steps.max()) + 1):
        word = flat[at]  # at step i a walk stands on word i at most
        sampled = np.flatnonzero((steps == step).any(axis=1))
        if len(sampled):
            value[:, sampled] = mix(value[:, sampled] * np.uint64(5) + word[:, sampled])
        at += ((word * coins[step]) >> np.uint64(63)).view(np.int64)
    return value


def edit_distances(item: np.ndarray, regions: np.ndarray, anywhere: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between ``item`` and a stretch of each region, a row of words, and where that stretch ends.

    The stretch begins with the region, or ``anywhere`` in it.
    """
    columns = np.arange(regions.shape[1] + 1, dtype=np.int32)
    row = np.broadcast_to(columns * (not anywhere), (len(regions), len(columns)))
    new = np.empty(row.shape, np.int32)
    for i, word in enumerate(item, 1):
        new[:, 0] = i
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (regions != word), out=new[:, 1:])
        row = np.minimum.accumulate(new - columns, axis=1) + columns
    return row.min(axis=1), row.argmin(axis=1)


def best_stretches(item: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least edits between ``item`` and any stretch of each region, where that begins, and its length."""
    least, end = edit_distances(item, regions, anywhere=True)
    back = end[:, None] - 1 - np.arange(regions.shape[1])
    turned = np.where(back >= 0, np.take_along_axis(regions, np.maximum(back, 0), axis=1), np.uint64(0))
    _, length = edit_distances(item[::-1], turned)
    return least, end - length, length


def benchmark_words(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id`` as text, ``words`` (hashes), ``size`` (window length) and ``hashes`` of every item long enough."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, t in zip(batch["item_id"], batch["text"].fillna(""), strict=True):
                words = split_words([t.lower()], marks=False).hashes
                if len(words) >= LEAST_WORDS:
                    sizes = window_sizes(len(words))
                    size = int(sizes[sizes <= len(words)][-1])
                    hashes = sampled_hashes(words[None, :size], walks())[0]
                    rows.append((item, words.view(np.int64), size, hashes.view(np.int64)))
            yield pd.DataFrame(rows, columns=["item_id", "words", "size", "hashes"])

    rows = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInPandas(scan, "item_id string, words array<long>, size int, hashes array<long>")


@dataclass
class Searched:
    """A block of benchmark items, ready to be looked up in a task."""

    ids: np.ndarray
    words: list[np.ndarray]
    sizes: list[int]
    hashes: np.ndarray  # sorted
    owners: np.ndarray  # the item of each hash
    pair_map: np.ndarray
    hash_map: np.ndarray


def _searched(items: pd.DataFrame) -> Searched:
    words = [np.asarray(w, np.int64).view(np.uint64) for w in items["words"]]
    hashes = np.concatenate([np.asarray(h, np.int64).view(np.uint64) for h in items["hashes"]])
    owners = np.repeat(np.arange(len(items)), walks())
    order = np.argsort(hashes, kind="stable")
    maps = np.zeros((2, 1 << BITMAP_BITS), bool)
    for w, size in zip(words, items["size"], strict=True):
        maps[0, _place(_salted(_pairs(w), size))] = True
    maps[1, _place(hashes)] = True
    sizes = sorted({int(s) for s in items["size"]})
    return Searched(items["item_id"].to_numpy(), words, sizes, hashes[order], owners[order], maps[0], maps[1])


def _matches(hashes: np.ndarray, ends: np.ndarray, items: Searched, similarity: float) -> Iterator[pd.DataFrame]:
    """Verified windows of some texts, whose words end at ``ends``: ``doc`` and ``item`` are positions."""
    pairs = _pairs(hashes)
    begins = np.concatenate([[0], ends])
    for size in items.sizes:
        longest = size * 11 // 10 + 1
        edits = most_edits(longest, similarity)
        hits = np.concatenate([[0], np.cumsum(items.pair_map[_place(_salted(pairs, size))], dtype=np.int32)])
        hits = np.pad(hits, (0, size), mode="edge")
        shared = hits[size - 1 : size - 1 + len(hashes)] - hits[: len(hashes)]
        starts = np.flatnonzero(shared >= max(size - 1 - 2 * edits, 1))
        starts = starts[ends[np.searchsorted(ends, starts, "right")] - starts >= size - edits]
        for at in np.array_split(starts, max(1, len(starts) * size >> 20)):
            words = _region(hashes, ends, at, size)
            sampled = sampled_hashes(words, walks())
            row, walk = np.nonzero(items.hash_map[_place(sampled)])
            low = np.searchsorted(items.hashes, sampled[row, walk], "left")
            count = np.searchsorted(items.hashes, sampled[row, walk], "right") - low
            start = at[np.repeat(row, count)]
            item = items.owners[np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
            for i, start in _runs(item, start, ends, size):
                least, begin, length = best_stretches(items.words[i], _region(hashes, ends, start, size + longest + edits))
                doc = np.searchsorted(ends, start, "right")
                near = {"doc": doc, "item": i, "edits": least, "first_word": start + begin - begins[doc], "words": length}
                near = pd.DataFrame(near).assign(item_words=len(items.words[i]))
                yield near[least <= most_edits(len(items.words[i]), similarity)]


def _region(hashes: np.ndarray, ends: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` words from each start, zeros beyond the text's end."""
    places = starts[:, None] + np.arange(size)
    inside = places < ends[np.searchsorted(ends, starts, "right")][:, None]
    return np.where(inside, hashes[np.minimum(places, len(hashes) - 1)], np.uint64(0))


def _runs(item: np.ndarray, start: np.ndarray, ends: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each item with the first starts of its runs of candidate windows; a run spans less than ``size`` starts."""
    item, start = np.unique(np.stack([item, start]), axis=1)
    doc = np.searchsorted(ends, start, "right")
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(doc) != 0) | (np.diff(start) > size)
    first = start[np.maximum.accumulate(np.where(new, np.arange(len(start)), 0))]
    part = (start - first) // size
    new[1:] |= np.diff(part) != 0
    item, start = item[new], start[new]
    for i in np.unique(item):
        yield i, start[item == i]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    similarity: float = SIMILARITY,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """A row for each document and benchmark item that it holds, with the item's best place in it.

    Words are runs of letters and digits, compared without case. ``edits`` words
    at most (1 - ``similarity`` of the item's ``item_words``) are inserted,
    deleted or replaced; ``first_word`` and ``words`` give the passage in the
    document. Null texts hold nothing, items under five words are not looked
    for, and rows that repeat an id count as one document or item.

    The benchmark is searched in blocks of about ``block_words`` words, each
    sent to all tasks for a pass over the documents.
    """
    send_library(docs.sparkSession)
    items = stored(benchmark_words(benchmark, item_id, item_text), "benchmark-items")
    blocks = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 1) // block_words)
    rows, kind = with_text_ids(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), "doc_id")
    schema = "doc_id string, item_id string, edits int, first_word int, words int, item_words int"

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toPandas()
        sent = docs.sparkSession.sparkContext.broadcast(_searched(part) if len(part) else None)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first, texts in in_pieces(batch["text"].fillna("")):
                    found = split_words([t.lower() for t in texts], marks=False)
                    if sent.value is None or len(found.hashes) < 2:
                        continue
                    for near in _matches(found.hashes, found.text_starts[1:], sent.value, similarity):
                        if len(near):
                            ids = batch["doc_id"].iloc[first + near["doc"].to_numpy()].to_numpy()
                            yield near.assign(doc_id=ids, item_id=sent.value.ids[near["item"]]).drop(columns=["doc", "item"])

        return rows.mapInPandas(scan, schema)

    best = F.min(F.struct("edits", "first_word", "words", "item_words")).alias("best")
    matches = reduce(DataFrame.union, map(search, range(blocks)))
    ids = F.col("doc_id").cast(kind).alias("doc_id"), F.col("item_id").cast(benchmark.schema[item_id].dataType).alias("item_id")
    return matches.groupBy("doc_id", "item_id").agg(best).select(*ids, "best.*")


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they were.

    Each row is judged by its own text, whatever rows share its id or have none.
    """
    key = fresh_name("text_key", docs.columns)
    keyed = docs.withColumn(key, F.xxhash64(F.col("text").cast("string")))
    found = find_passages(keyed, benchmark, doc_id=key).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(found, key, "left_anti").select(*docs.columns)
