"""Connected components of an undirected graph given as an edge list.

The graph is contracted round by round. Every node joins the neighbour that
comes first in a hashed order, if that comes before itself; edges are rewritten
to the joined nodes, and copies and loops drop out. The hashed order makes a
long chain break into short pieces, so the edge list shrinks by a constant
factor each round whatever ids the chain has. At the end each round's mapping
is applied backwards, from the few last nodes to all.

Mappings hold each label once, so looking one up never meets a hot key on that
side, and a giant component costs no more than many small ones. Rounds are
written to the session's shared work area: lineage stays short, and a lost
executor costs one round. The only value that reaches the driver is whether
edges remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.session import work_area


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, its component's smallest id.

    Edges with a null end or from a node to itself are left out.
    """
    spark = edges.sparkSession
    area = work_area(spark, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{area}/{name}")
        return spark.read.schema(df.schema).parquet(f"{area}/{name}")

    def links(df: DataFrame, a: str, b: str) -> DataFrame:
        ends = df.where(F.col(a) != F.col(b))
        return ends.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    left = kept(links(edges, src, dst), "edges-0")
    mappings: list[DataFrame] = []
    while not left.isEmpty():
        step = len(mappings)
        order = F.struct(F.xxhash64("b", F.lit(step)).alias("rank"), F.col("b").alias("id"))
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order).alias("near"))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("rank"), F.col("a").alias("id"))
        joined = kept(first.select(F.col("a").alias("node"), F.least("near", own)["id"].alias("label")), f"joined-{step}")
        at_a = joined.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        at_b = joined.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        left = kept(links(left.join(at_a, "a").join(at_b, "b"), "to_a", "to_b"), f"edges-{step + 1}")
        mappings.append(joined)
    if not mappings:
        return left.select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = mappings.pop()
    while mappings:
        later = found.select(F.col("node").alias("label"), F.col("label").alias("last"))
        found = mappings.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    found = kept(found, "labels")
    smallest = found.groupBy("label").agg(F.min("node").alias("component"))
    return found.join(smallest, "label").select("node", "component")
