"""Dealing rows to as many tasks as their number asks for.

An aggregate keeps its groups in memory, first where the rows are read and then
after the shuffle. With a fixed number of tasks both grow with the table, until
groups spill to disk. :func:`deal` sends the rows to their groups' tasks before
anything is aggregated, and takes more tasks for more rows, so that each holds
about the same number at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, rows: float, most: int | None = None) -> int:
    """Tasks that get about ``most`` of so many rows each, at least the session's shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(rows) // (most or ROWS_PER_TASK)))


def deal(rows: DataFrame, total: int, *keys: str, most: int | None = None) -> DataFrame:
    """``rows``, about ``total`` of them, with equal ``keys`` in one task and about ``most`` rows in each.

    A grouping by ``keys``, or by these and more columns, needs no further shuffle.
    Where the session's shuffle partitions are enough, Spark may merge small ones.
    """
    tasks = tasks_for(rows.sparkSession, total, most)
    enough = tasks == tasks_for(rows.sparkSession, 0)
    return rows.repartition(*keys) if enough else rows.repartition(tasks, *keys)
