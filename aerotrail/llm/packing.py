"""Texts as packed matrices of token ids for training.

Documents are encoded, an end-of-text token after each, and packed into rows of
a fixed length by best-fit decreasing: the longest piece first, each into the
fullest row that still has room, found in a segment tree over free capacities.
Documents longer than a row are cut into full rows and a rest, losing nothing.

A task packs its documents in batches of bounded size, so texts are not
shuffled and memory does not grow with the input. A packed row records where
its pieces end and at which token of its document each begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.llm.common import with_text_ids
from aerotrail.llm.encoding import encoder, shared_vocabulary

ROW_TOKENS = 2048
BATCH_ROWS = 2048
PADDING = 0


class Capacities:
    """Open rows by free capacity, for 0 to ``most``: the least one that fits is found in log time."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = self.leaves + free
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the capacity and number of the fullest row with ``need`` free."""
        node = self.leaves + need
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        free = node - self.leaves
        row = self.rows[free].pop()
        while node:
            self.count[node] -= 1
            node >>= 1
        return free, row


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces into rows; each row lists its pieces' positions. No piece may exceed ``capacity``."""
    open_rows, rows = Capacities(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_rows.take(lengths[piece])
        free, row = found or (capacity, len(rows))
        if found is None:
            rows.append([])
        rows[row].append(piece)
        open_rows.add(free - lengths[piece], row)
    return rows


def pack_tokens(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    row_tokens: int = ROW_TOKENS,
    batch_rows: int = BATCH_ROWS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Packed rows; every token of every document is in exactly one.

    ``part``, ``row``: the task and the row's place in its matrix. ``ids``:
    ``row_tokens`` little-endian 32-bit token ids, padded with zeros; the rows of
    a part in order are its matrix. ``cumulative_lengths``: 0 and where each
    piece ends. ``doc_ids``, ``doc_offsets``: each piece's document and its first
    token's position in it. ``position_ids``: the tokens' positions, which start
    again at 0 with every piece. A null or empty text is an end-of-text token alone.
    """
    sent = shared_vocabulary(docs.sparkSession, vocabulary)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(sent.value)
        end = np.array([coder.end_of_text], "<u4")
        part, first = TaskContext.get().partitionId(), 0
        pieces: list[tuple[object, int, np.ndarray]] = []
        held = 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal first, pieces, held
            rows = best_fit_decreasing([len(p[2]) for p in pieces], row_tokens)
            for at in range(0, len(rows), 256):
                yield packed(rows[at : at + 256])
            pieces, held = [], 0

        def packed(rows: list[list[int]]) -> pd.DataFrame:
            nonlocal first
            out = []
            for row in rows:
                parts = [pieces[i] for i in row]
                ids = np.full(row_tokens, PADDING, "<u4")
                tokens = np.concatenate([p[2] for p in parts])
                ids[: len(tokens)] = tokens
                ends = np.cumsum([0, *(len(p[2]) for p in parts)])
                out.append((part, first, ids.tobytes(), ends, [p[0] for p in parts], [p[1] for p in parts]))
                first += 1
            return pd.DataFrame(out, columns=["part", "row", "ids", "cumulative_lengths", "doc_ids", "doc_offsets"])

        for batch in batches:
            for doc, t in zip(batch["doc_id"].tolist(), batch["text"].fillna(""), strict=True):
                tokens = np.concatenate([coder.encode(t), end])
                for at in range(0, len(tokens), row_tokens):
                    pieces.append((doc, at, tokens[at : at + row_tokens]))
                held += len(tokens)
                if held >= row_tokens * batch_rows:
                    yield from flush()
        if pieces:
            yield from flush()

    rows, kind = with_text_ids(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), "doc_id")
    packed_rows = rows.mapInPandas(
        pack,
        "part int, row int, ids binary, cumulative_lengths array<int>, doc_ids array<string>, doc_offsets array<long>",
    )
    return packed_rows.withColumn("doc_ids", F.col("doc_ids").cast(f"array<{kind}>")).withColumn("position_ids", position_ids())


def position_ids(cumulative_lengths: str = "cumulative_lengths") -> F.Column:
    """Positions of a packed row's tokens, from 0 again at every piece."""
    ends = F.col(cumulative_lengths)
    starts = F.slice(ends, 1, F.size(ends) - 1)
    lengths = F.zip_with(starts, F.slice(ends, 2, F.size(ends) - 1), lambda a, b: b - a)
    return F.flatten(F.transform(lengths, lambda n: F.sequence(F.lit(0), n - 1)))


def write_matrices(packed: DataFrame, folder: str) -> None:
    """Write packed rows as Parquet, the rows of each part in the order of its matrix."""
    packed.write.parquet(folder)
