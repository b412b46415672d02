"""Neighbouring rows within a key, without a window per key.

``lag`` and ``lead`` over ``Window.partitionBy(key)`` make one task handle every
row of a key. :func:`neighbour_in_key` gives each row the named columns of the
previous (or next) row of its key in a stated order, with the same split as
the itinerary scan: range partitioning by (key, order) so a heavy key spans
several tasks, a vectorised shift over each Arrow batch with the row across
each batch edge carried along, and at most one carried row per task for the
row just across a task boundary. The sorted slices are checkpointed so both
passes see the same slices.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerotrail.session import checkpoint_root

# The per-task functions below are shipped to executors by value, so the
# workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nonempty(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield batch.reset_index(drop=True)


def neighbour_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    direction: int = -1,
    prefix: str = "prev_",
    slices: int | None = None,
) -> DataFrame:
    """``df`` plus ``prefix + v`` for each v in ``values``, taken from the previous
    (``direction=-1``) or next (``direction=1``) row of the same ``key`` in ``order``.

    Rows without such a neighbour get nulls. ``order`` must make rows of a
    key unique, or ties are broken arbitrarily.
    """
    checkpoint_root(df.sparkSession)
    sort_cols = [key, *order]
    keyed = df.repartitionByRange(slices, *sort_cols) if slices else df.repartitionByRange(*sort_cols)
    ordered = keyed.sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    schema = ordered.schema

    edge_fields = [T.StructField("slice", T.IntegerType()), T.StructField("edge", T.StringType())]
    edge_schema = T.StructType(edge_fields + [schema[key]] + [schema[v] for v in values])

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for batch in _nonempty(batches):
            if first is None:
                first = batch.iloc[[0]][[key, *values]]
            last = batch.iloc[[len(batch) - 1]][[key, *values]]
        if first is None:
            return
        picked = pd.concat([first, last], ignore_index=True)
        picked.insert(0, "edge", ["first", "last"])
        picked.insert(0, "slice", TaskContext.get().partitionId())
        yield picked

    # at most two rows per slice: its first and last row
    rows = ordered.mapInPandas(edges, edge_schema).collect()
    by_slice: dict[int, dict] = {}
    for r in rows:
        by_slice.setdefault(r["slice"], {})[r["edge"]] = r.asDict()
    order_ids = sorted(by_slice)
    across: dict[int, dict] = {}
    for i, part in enumerate(order_ids):
        j = i + direction
        if 0 <= j < len(order_ids):
            other = by_slice[order_ids[j]]["last" if direction < 0 else "first"]
            mine = by_slice[part]["first" if direction < 0 else "last"]
            if other[key] == mine[key]:
                across[part] = other

    out_schema = T.StructType(
        list(schema.fields) + [T.StructField(prefix + v, schema[v].dataType) for v in values]
    )

    def finish(batch: pd.DataFrame, neighbour: dict | None) -> pd.DataFrame:
        """The batch with its neighbour columns; ``neighbour`` is the row across its edge."""
        keys = batch[key].to_numpy()
        n = len(batch)
        src = np.arange(n) + direction
        inside = (src >= 0) & (src < n)
        same = np.zeros(n, dtype=bool)
        same[inside] = keys[src[inside]] == keys[inside]
        edge = 0 if direction < 0 else n - 1
        out = batch.copy()
        for v in values:
            col = batch[v].to_numpy(dtype=object)
            shifted = np.full(n, None, dtype=object)
            shifted[same] = col[src[same]]
            if neighbour is not None and neighbour[key] == keys[edge]:
                shifted[edge] = neighbour[v]
            out[prefix + v] = shifted
        return out

    def shift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # batches stream through one at a time; the row across each batch edge
        # is carried from the batch before (or, for the next row, held one batch)
        outside = across.get(TaskContext.get().partitionId())
        held = None
        for batch in _nonempty(batches):
            if direction < 0:
                yield finish(batch, outside)
                outside = batch.iloc[len(batch) - 1].to_dict()
            else:
                if held is not None:
                    yield finish(held, batch.iloc[0].to_dict())
                held = batch
        if held is not None:
            yield finish(held, outside)

    return ordered.mapInPandas(shift, out_schema)
