"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path
from zipfile import PyZipFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import aerotrail
from aerotrail.session import work_area

SPACE = "\t\n\x0b\x0c\r "


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def send_library(spark: SparkSession) -> None:
    """Let Python workers import this package where it isn't installed; sent once in each Spark application."""
    context, package = spark.sparkContext, Path(aerotrail.__file__).parent
    sent = any(address.endswith("/aerotrail.zip") for address in context.listFiles)
    if sent or not package.is_dir():  # no folder: it was submitted as an archive
        return
    path = f"{tempfile.mkdtemp(prefix='aerotrail-code-')}/aerotrail.zip"  # Spark serves it to the executors
    with PyZipFile(path, "w") as archive:
        archive.writepy(str(package))
    context.addPyFile(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the session's shared work area and read it back.

    The rows are computed once however often the result is used, and a lost
    executor costs no recomputation, as the files lie in the shared folder.
    """
    path = work_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_ids(docs: DataFrame, doc_id: str) -> tuple[DataFrame, str]:
    """``docs`` with ``doc_id`` as text, and its former type.

    pandas turns whole numbers beside a null into floats, which changes ids above
    2**53. As text they pass through Python unchanged; cast them back afterwards.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.withColumn(doc_id, docs[doc_id].cast("string")), kind


def fresh_name(prefix: str, taken: list[str]) -> str:
    """A column name that no input column has."""
    name = prefix
    while name in taken:
        name = f"{prefix}_{uuid.uuid4().hex[:6]}"
    return name


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``keys`` so that no group of equal keys is cut.

    Each piece holds many whole groups, about ``rows`` rows, more only if one
    group alone has more.
    """
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        last = batch[keys].iloc[-1]
        if (held[0][keys].iloc[0] == last).all():
            continue
        joined = pd.concat(held, ignore_index=True)
        other = (joined[keys] != last).any(axis=1).to_numpy()
        cut = int(np.flatnonzero(other)[-1]) + 1
        yield joined.iloc[:cut]
        held = [joined.iloc[cut:]]
        size = len(held[0])
    if held:
        yield pd.concat(held, ignore_index=True)


def merge_linked(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the pairs (a, b) into ``root`` in place; each entry ends at its set's smallest position."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        ra, rb = ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root[:] = above
