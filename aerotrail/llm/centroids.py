"""K-means over wide vectors whose columns are dealt to different tasks.

Vectors are turned into whole numbers and cut into column blocks, so that no
task needs a whole centroid:

1. every column block computes exact squared distances of its vectors to its
   slice of each centroid;
2. the blocks' partial distances are added by vector, and each vector takes the
   nearest centroid;
3. the choice goes back to the blocks, whose sums move each slice on its own.

Vectors travel in chunks of a few thousand as packed matrices. A round shuffles
one distance for each vector, centroid and block, never the vectors. The driver
holds the centroids alone: their size doesn't depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.llm.common import send_library, stored

SCALE = 1024
CHUNK = 4096


def whole_vectors(vectors: DataFrame, width: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``id`` and ``x`` (floor of SCALE times each component) of vectors with ``width`` finite components."""
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(embedding, lambda v: F.floor(v.cast("double") * SCALE))
    return vectors.where((F.size(embedding) == width) & finite).select(F.col(vec_id).alias("id"), whole.alias("x"))


def column_blocks(vectors: DataFrame, width: int, blocks: int) -> DataFrame:
    """``chunk``, ``block`` and the block's columns of a chunk's vectors as a matrix; block 0 also lists their ids."""
    edges = np.linspace(0, width, blocks + 1).astype(int)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                part = batch.slice(first, CHUNK)
                x = part["x"].flatten().to_numpy().reshape(part.num_rows, width)
                offsets = pa.array([0, *[part.num_rows] * blocks], pa.int32())
                columns = [
                    pa.array([chunk] * blocks, pa.int64()),
                    pa.array(range(blocks), pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.concat_arrays([part["id"]])),
                    pa.array([np.ascontiguousarray(x[:, a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "block", "ids", "x"])
                chunk += 1

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(cut, f"chunk long, block int, ids array<{kind}>, x binary")


def _matrix(packed: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(packed, np.int64).reshape(-1, columns)


def assign(table: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """``chunk`` and, for each of its vectors in order, the nearest centroid's number and squared distance."""
    k = len(slices[0])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, block, packed in batch.itertuples(index=False):
                part = slices[block]
                x = _matrix(packed, part.shape[1])
                distance = np.stack([((x - c) ** 2).sum(axis=1) for c in part], axis=1)
                yield pd.DataFrame({"chunk": [chunk], "distance": [distance.tobytes()]})

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(_matrix(packed, k) for packed in rows["distance"])
        cluster = total.argmin(axis=1)  # the smaller number on ties
        distance = total[np.arange(len(total)), cluster]
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "cluster": [cluster], "distance": [distance]})

    distances = table.select("chunk", "block", "x").mapInPandas(partial, "chunk long, distance binary")
    return distances.groupBy("chunk").applyInPandas(nearest, "chunk long, cluster array<int>, distance array<long>")


def moved(table: DataFrame, assigned: DataFrame, slices: list[np.ndarray]) -> list[np.ndarray]:
    """Each block's slices at the floored means of their vectors; a centroid without vectors stays."""
    k = len(slices[0])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, packed, cluster in batch.itertuples(index=False):
                x = _matrix(packed, slices[block].shape[1])
                total = np.stack([x[cluster == c].sum(axis=0) for c in range(k)])
                found = pd.DataFrame({"cluster": range(k), "n": np.bincount(cluster, minlength=k), "total": list(total)})
                yield found.assign(block=block)

    parts = (
        table.select("chunk", "block", "x")
        .join(assigned.select("chunk", "cluster"), "chunk")
        .select("block", "x", "cluster")
        .mapInPandas(sums, "cluster int, n long, total array<long>, block int")
        .select("block", "cluster", "n", F.posexplode("total").alias("column", "total"))
        .groupBy("block", "cluster", "column")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .where(F.col("n") > 0)
        .select("block", "cluster", "column", F.expr("(total - pmod(total, n)) div n").alias("mean"))
        .toPandas()  # a number for each centroid and column
    )
    out = [s.copy() for s in slices]
    for block, rows in parts.groupby("block"):
        out[block][rows["cluster"].to_numpy(), rows["column"].to_numpy()] = rows["mean"].to_numpy()
    return out


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    width: int = 64,
    blocks: int = 4,
    seed: int = 3,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds, its squared distance, and the clustering's quality.

    The first centroids are the vectors with the smallest hashes of seed and id, so
    reruns agree; with fewer vectors than ``clusters`` there are fewer. Vectors
    that are null, of another width, or hold a null or a component that isn't
    finite are left out. Arithmetic is exact while squared distances fit 64 bits.
    """
    send_library(vectors.sparkSession)
    whole = whole_vectors(vectors, width, vec_id, embedding)
    table = stored(column_blocks(whole, width, blocks), "column-blocks")
    first = (
        whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), "x")
        .limit(clusters)
        .select("x")
        .collect()
    )
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, width)
    slices = np.array_split(centroids, np.linspace(0, width, blocks + 1).astype(int)[1:-1], axis=1)
    for _ in range(rounds if len(centroids) else 0):
        slices = moved(table, assign(table, slices), slices)
    final = np.concatenate(slices, axis=1)
    hashes = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in final]
    schema = "cluster int, centroid array<long>, centroid_sha256 string"
    named = vectors.sparkSession.createDataFrame([(i, c.tolist(), h) for i, (c, h) in enumerate(zip(final, hashes, strict=True))], schema)
    result = stored(
        assign(table, slices)
        .join(table.where("block = 0").select("chunk", "ids"), "chunk")
        .select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("v"))
        .select(F.col("v.ids").alias(vec_id), "v.cluster", "v.distance"),
        "clustered",
    )
    inertia = result.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = result.agg(F.sum("distance")).first()[0]
    return (
        result.join(F.broadcast(inertia.join(named, "cluster")), "cluster")  # a row for each cluster
        .withColumn("inertia", F.lit(total).cast("long"))
        .select(vec_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "centroid")
    )


def cluster_digest(vectors: DataFrame) -> DataFrame:
    """The clustering with each final centroid as a hash of its numbers."""
    return cluster_vectors(vectors).drop("centroid")
