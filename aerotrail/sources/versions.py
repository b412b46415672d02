"""Tables that are replaced as a whole, without a moment in which none is complete.

Such a table is a folder of versions, ``v000001`` and up, each a Parquet dataset.
A version counts once Spark has committed it, which ends with its ``_SUCCESS``
file, so that one small file switches readers over. A write that stops part way
leaves the version before it in place, and the next write takes a new number.
Older versions stay for readers still at work; removing them is up to whoever
runs the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The version numbers in a folder, each with whether it is complete."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    names = [s.getPath() for s in files.listStatus(path)]
    return {
        int(p.getName()[1:]): files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
        for p in names
        if p.getName().startswith("v") and p.getName()[1:].isdigit()
    }


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the newest complete version, or None before the first."""
    done = [n for n, complete in _versions(spark, folder).items() if complete]
    return f"{folder.rstrip('/')}/v{max(done):06d}" if done else None


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The table as the last finished write left it."""
    path = current_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no complete version of a table")
    return spark.read.parquet(path)


def replace_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows``, which may come from the table itself, as its new version, and read that back."""
    spark = rows.sparkSession
    path = f"{folder.rstrip('/')}/v{max(_versions(spark, folder), default=0) + 1:06d}"
    rows.write.parquet(path)
    if current_version(spark, folder) != path:
        raise RuntimeError(f"{path} has no _SUCCESS file; set mapreduce.fileoutputcommitter.marksuccessfuljobs to true")
    return spark.read.parquet(path)
