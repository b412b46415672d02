"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of concatenated sign hashes on random
hyperplanes through the vectors' mean, sorts all vectors by it, and compares
each with a window of those that follow, also across the edges of partitions.
Near vectors share long key prefixes, so they lie close in some pass; pairs that
reach the cosine are united across passes.

How many passes a table needs, and how wide a window, is measured on it: sample
vectors get a partner at just the cosine asked for, and all vectors are counted
that would stand between the two in each pass. Passes are added, and then the
window is widened, until the wanted share of these hardest pairs meets.

Large groups of near copies fill more than a window. They still come out whole,
since neighbours in order are linked and links are united. To count every
vector's partners, the members of each group are then compared with each other
in blocks, spread over tasks; no pair is written out. Equal vectors are
compared once and counted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrail.llm.common import merge_linked, send_library, stored, whole_groups
from aerotrail.operators.components import connected_components

PASSES = 12
KEY_BITS = 48
NEIGHBOURS = 128
BLOCK = 2048
EDGE_RUN = 4096  # vectors at partition edges that one task compares
RECALL = 0.995  # of pairs at just the least cosine
PROBES = 400
MOST_PASSES = 96  # from here on a wider window finds more than further passes


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def projection_keys(x: np.ndarray, passes: range, seed: int = 29) -> np.ndarray:
    """A row of keys for each vector, one for each pass; the first hyperplanes weigh most in the order."""
    size = (x.shape[1], KEY_BITS)
    planes = np.hstack([np.random.default_rng([seed, x.shape[1], i]).standard_normal(size) for i in passes])
    signs = (x @ planes > 0).reshape(len(x), len(passes), KEY_BITS)
    return signs @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))


def _by_length(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Vectors of different lengths are never compared."""
    for _, part in block.groupby(block["vector"].map(len), sort=True):
        yield part


def mean_vectors(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean direction of the vectors of each length."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part in _by_length(batch):
                x = unit_rows(part["vector"])
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + np.append(x.sum(axis=0), len(x))
        if sums:
            yield pd.DataFrame({"size": list(sums), "total": list(sums.values())})

    means: dict[int, np.ndarray] = {}
    for row in vectors.select("vector").mapInPandas(add, "size long, total array<double>").toLocalIterator():
        means[row["size"]] = means.get(row["size"], 0) + np.array(row["total"])
    return {size: total[:-1] / total[-1] for size, total in means.items()}


def needed_search(
    vectors: DataFrame, means: dict[int, np.ndarray], least: float, passes: int, neighbours: int, recall: float = RECALL
) -> tuple[int, int]:
    """How many passes, and how wide a window, find the share ``recall`` of pairs at a cosine of ``least``."""
    sample = vectors.select("vector").orderBy(F.xxhash64("node"), "node").limit(PROBES).toPandas()
    probes = [unit_rows(part["vector"]) for part in _by_length(sample)] if len(sample) else []
    rng = np.random.default_rng(7)
    partners = []
    for x in probes:
        aside = rng.standard_normal(x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners.append(least * x + max(1 - least**2, 0) ** 0.5 * aside)
    between = np.full(len(sample), np.inf)
    done = 0
    while len(sample):
        tried = range(done, done + PASSES if done else passes)
        ends = [np.stack([projection_keys(v - means[v.shape[1]], tried) for v in pair]) for pair in zip(probes, partners, strict=True)]
        low, high = np.concatenate([e.min(axis=0) for e in ends]), np.concatenate([e.max(axis=0) for e in ends])
        begins = np.cumsum([0, *map(len, probes)])

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros(low.shape, np.int64)
            for batch in batches:
                for part in _by_length(batch):
                    x = unit_rows(part["vector"])
                    keys = projection_keys(x - means[x.shape[1]], tried)
                    apart = np.ones((len(x), len(low)), bool)  # copies of a probe lead to it, so they don't stand between
                    for at, probe in zip(begins, probes):
                        if probe.shape[1] == x.shape[1]:
                            apart[:, at : at + len(probe)] = x @ probe.T < least
                    for i in range(len(tried)):
                        inside = (keys[:, i, None] >= low[:, i]) & (keys[:, i, None] <= high[:, i])
                        counts[:, i] += (inside & apart).sum(axis=0)
            yield pd.DataFrame({"counts": [counts.ravel()]})

        counts = sum(np.array(r[0]) for r in vectors.select("vector").mapInPandas(count, "counts array<long>").toLocalIterator())
        between = np.minimum(between, counts.reshape(low.shape).min(axis=1))
        done = tried.stop
        if (between < neighbours).mean() >= recall:
            break
        if done >= MOST_PASSES:
            while (between < neighbours).mean() < recall:
                neighbours *= 2
            break
    return max(done, passes), neighbours


def _links_in_order(rows: pd.DataFrame, least: float, neighbours: int) -> Iterator[pd.DataFrame]:
    """Each vector that is near one of the ``neighbours`` before or after it, linked to the first of its set."""
    for part in _by_length(rows):
        x, nodes, root = unit_rows(part["vector"]), part["node"].to_numpy(), np.arange(len(part))
        step = min(neighbours, BLOCK)
        for at in range(0, len(x), step):
            for to in range(at, min(at + step + neighbours, len(x)), 2 * step):
                a, b = np.nonzero(x[at : at + step] @ x[to : to + 2 * step].T >= least)
                later = b + to > a + at
                merge_linked(root, a[later] + at, b[later] + to)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pd.DataFrame({"src": nodes[root[linked]], "dst": nodes[linked]})


def _windows(batches: Iterator[pd.DataFrame], least: float, neighbours: int) -> Iterator[pd.DataFrame]:
    tail: pd.DataFrame | None = None
    for batch in batches:
        rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
        yield from _links_in_order(rows, least, neighbours)
        tail = rows.tail(neighbours)


def _in_runs(edges: DataFrame, neighbours: int) -> DataFrame:
    """Edge rows in the order of their pass, cut into runs that tasks share out.

    Each run also begins with the last ``neighbours`` rows of the run before it,
    so the cuts separate no two rows that the window would compare.
    """
    length = max(EDGE_RUN, 2 * neighbours)
    so_far = Window.partitionBy("pass").orderBy("part")  # a row per task
    sizes = edges.groupBy("pass", "part").agg(F.count(F.lit(1)).alias("rows"))
    starts = sizes.select("pass", "part", (F.sum("rows").over(so_far) - F.col("rows")).alias("start"))
    rank, run = F.col("start") + F.col("place"), F.floor(F.col("rank") / length)
    runs = F.when(F.col("rank") % length >= length - neighbours, F.array(run, run + 1)).otherwise(F.array(run))
    dealt = edges.join(starts, ["pass", "part"]).withColumn("rank", rank).withColumn("run", F.explode(runs))
    return dealt.repartition("pass", "run").sortWithinPartitions("pass", "run", "rank")


def pass_links(vectors: DataFrame, keys: list[str], least: float, neighbours: int) -> DataFrame:
    """Links found by a pass for each key: each vector to the first of its set within the task.

    The first and last ``neighbours`` vectors of every partition are then compared
    in the order of the partitions, so a pair on two sides of an edge is found too.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), 0
        last: pd.DataFrame | None = None

        def numbered() -> Iterator[pd.DataFrame]:
            nonlocal seen
            for batch in batches:
                yield batch.assign(place=np.arange(seen, seen + len(batch)))
                seen += len(batch)

        def edge(rows: pd.DataFrame) -> pd.DataFrame:
            return rows[["pass", "node", "vector", "place"]].assign(part=part, src=-1, dst=-1)

        for batch in numbered():
            yield edge(batch[batch["place"] < neighbours])
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            for links in _links_in_order(rows, least, neighbours):
                yield links.assign(**{"pass": -1, "node": -1, "vector": None, "place": -1, "part": part})
            last = rows.tail(neighbours)
        if last is not None:
            rest = edge(last[last["place"] >= neighbours])
            yield rest.assign(place=neighbours + np.arange(len(rest)))  # edge rows are numbered without gaps

    def one_pass(i: int, key: str) -> DataFrame:
        rows = vectors.select(F.lit(i).alias("pass"), "node", "vector", key)
        ordered = rows.repartitionByRange(F.col(key), F.col("node")).sortWithinPartitions(key, "node")
        return ordered.mapInPandas(compare, "src long, dst long, pass int, part int, place long, node long, vector array<double>")

    found = stored(reduce(DataFrame.union, (one_pass(i, key) for i, key in enumerate(keys))), "vector-links")
    edges = _in_runs(found.where("vector is not null"), neighbours)
    across = edges.select("node", "vector").mapInPandas(lambda b: _windows(b, least, neighbours), "src long, dst long")
    return found.where("vector is null").select("src", "dst").union(across)


def count_partners(members: DataFrame, least: float, block: int = BLOCK) -> DataFrame:
    """``node`` and ``partners``, the rows at ``least`` or more within the node's group, itself included.

    ``members`` has ``component``, its ``size`` in vectors, ``node``, ``vector`` and ``copies``. A group is
    cut into blocks of about ``block`` vectors, and every two blocks meet in one
    cell, so no task holds more than two blocks of a group.
    """
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = (
        members.withColumn("blocks", F.ceil(F.col("size") / block))
        .withColumn("mine", mine)
        .withColumn("other", other)
        .select("component", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "node", "vector", "copies")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in whole_groups(batches, ["component", "low", "high"], rows=2 * block):
            for (_, low, high), cell in piece.groupby(["component", "low", "high"]):
                for part in _by_length(cell):
                    x, copies, mine = unit_rows(part["vector"]), part["copies"].to_numpy(), part["mine"].to_numpy()
                    near = x @ x.T >= least
                    np.fill_diagonal(near, low == high)
                    if low != high:
                        near &= mine[:, None] != mine[None, :]
                    yield pd.DataFrame({"node": part["node"], "partners": near @ copies})

    return (
        cells.repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInPandas(compare, "node long, partners long")
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def link_vectors(
    table: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    least: float = 0.95,
    passes: int = PASSES,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing. Vectors link only with others of their length. Rows that
    repeat an id count as vectors of their own. ``passes`` and ``neighbours`` are
    the least search; a table that needs more gets more.
    """
    send_library(table.sparkSession)
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(usable & F.exists("vector", lambda v: v != 0), F.lit(False))
    good = rows.where(usable)
    same = good.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(same.withColumn("node", F.monotonically_increasing_id()), "vectors")
    means = mean_vectors(distinct)
    passes, neighbours = needed_search(distinct, means, least, passes, neighbours)
    names = [f"key{i}" for i in range(passes)]

    def with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _by_length(batch):
                x = unit_rows(part["vector"])
                keys = projection_keys(x - means[x.shape[1]], range(passes))
                yield pd.concat([part.reset_index(drop=True), pd.DataFrame(keys, columns=names)], axis=1)

    schema = "node long, vector array<double>, " + ", ".join(f"{n} long" for n in names)
    keyed = stored(distinct.select("node", "vector").mapInPandas(with_keys, schema), "vector-keys")
    groups = connected_components(pass_links(keyed, names, least, neighbours))
    members = stored(distinct.join(groups, "node"), "vector-groups")
    whole = members.groupBy("component").agg(F.count("*").alias("size"), F.min("first_id").alias("component_id"))
    members = members.join(stored(whole, "vector-group-sizes"), "component")  # of known size, so a large group needn't move
    grouped = members.join(count_partners(members, least), "node").select("vector", "partners", "component_id")
    alone = distinct.join(groups, "node", "left_anti").select(
        "vector", F.col("copies").alias("partners"), F.col("first_id").alias("component_id")
    )
    found = good.join(grouped.union(alone), "vector").select(
        "vec_id", (F.col("partners") - 1).alias("n_links"), "component_id"
    )
    return found.union(rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))


def vector_groups(embeddings: DataFrame) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95; the smallest id of a group is kept."""
    links = link_vectors(embeddings)
    return links.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
