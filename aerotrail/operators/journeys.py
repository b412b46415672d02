"""Journeys: legs that belong together until the passenger is home again or pauses.

Where a journey starts depends on where the one before it ended, so a
passenger's legs must be read in order. One passenger may still hold a large
part of the log. Legs are therefore range-partitioned by (passenger, order),
and the slices of a passenger are read at the same time:

1. Each slice works out what its first passenger's legs do to *any* journey
   that may reach it. A journey is known by its home alone, and two journeys
   that once stand at the same home stay together, so one pass follows them all.
   The result has an entry for each country text that ends a journey.
2. These short tables, in order, tell which journey really reaches each slice.
3. Each slice then cuts its legs into journeys, and the parts of a journey that
   spans slices are added up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.session import checkpoint_root

# shipped to executors by value: workers need numpy and pyarrow but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXIT = "open boolean, home string, started bigint"
SUMMARY = (
    "passengerId bigint, slice int, first_day int, last_day int, "
    f"endings array<struct<text: string, {EXIT}>>, closed struct<{EXIT}>, paused struct<{EXIT}>"
)
REACHING = "slice int, open boolean, home string, started bigint"
PART = "passengerId bigint, journey_no bigint, home string, first_day int, last_day int, legs bigint, returned boolean"


class _Path:
    """Journeys that have met: where they stand and how many began on the way."""

    __slots__ = ("open", "home", "started")

    def __init__(self):
        self.open, self.home, self.started = False, None, 0


class _AnyEntry:
    """Follows every journey that may reach a run of one passenger's legs."""

    def __init__(self, max_gap: int):
        self.max_gap = max_gap
        self.closed: _Path | None = _Path()  # the path that starts a journey with the next leg
        self.open: dict[str | None, _Path] = {}
        self.met: list[tuple[_Path, _Path, int]] = []
        self.from_closed = (self.closed, 0)
        self.endings: dict[str, tuple[_Path, int]] = {}
        self.paused: tuple[_Path, int] | None = None
        self.first_day = self.last_day = None

    def _meet(self, path: _Path, other: _Path) -> None:
        self.met.append((path, other, path.started - other.started))

    def leg(self, day: int, start: str | None, end: str | None) -> None:
        if self.first_day is None:
            self.first_day = day
        elif day - self.last_day > self.max_gap:
            paths = [*([self.closed] if self.closed else []), *self.open.values()]
            self.closed, self.open = paths[0], {}
            self.closed.open = False
            for path in paths[1:]:
                self._meet(path, self.closed)
            if self.paused is None:
                self.paused = (self.closed, self.closed.started)
        self.last_day = day
        if self.closed is not None:
            path, self.closed = self.closed, None
            path.open, path.home, path.started = True, start, path.started + 1
            if start in self.open:
                self._meet(path, self.open[start])
            else:
                self.open[start] = path
        if end is None:
            return
        self.closed = self.open.pop(end, None)
        if self.paused is None and end not in self.endings:
            self.closed = self.closed or _Path()
            self.endings[end] = (self.closed, self.closed.started)
        if self.closed is not None:
            self.closed.open = False

    def summary(self) -> dict:
        for path, other, ahead in reversed(self.met):  # a path's later meetings come first
            path.open, path.home, path.started = other.open, other.home, other.started + ahead

        def way_out(entry: tuple[_Path, int] | None) -> dict | None:
            if entry is None:
                return None
            path, before = entry
            return {"open": path.open, "home": path.home if path.open else None, "started": path.started - before}

        return {
            "first_day": self.first_day,
            "last_day": self.last_day,
            "endings": [{"text": text, **way_out(entry)} for text, entry in self.endings.items()],
            "closed": way_out(self.from_closed),
            "paused": way_out(self.paused),
        }


def _legs(batch: pa.RecordBatch, start: int = 0, end: int | None = None) -> Iterator[tuple]:
    part = batch.slice(start, None if end is None else end - start)
    return zip(*(part.column(name).to_pylist() for name in ("day", "from", "to")))


def journeys_of(legs: DataFrame, max_gap: int, slices: int | None = None) -> DataFrame:
    """One row per journey of ``legs`` (passengerId, day, seq, from, to), none of its ids or days null.

    A journey's home is the ``from`` of its first leg. It ends with the first leg
    whose ``to`` is its home, or before a leg more than ``max_gap`` days after the
    previous one. A null home is never reached.
    """
    checkpoint_root(legs.sparkSession)
    order = ["passengerId", "day", "seq"]
    rows = legs.select("passengerId", F.unix_date("day").alias("day"), "seq", "from", "to")
    rows = rows.repartitionByRange(slices, *order) if slices else rows.repartitionByRange(*order)
    ordered = rows.sortWithinPartitions(*order).checkpoint(eager=True)  # every pass sees the same slices

    def to_arrow(found: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, schema=schema)

    way = [("open", pa.bool_()), ("home", pa.string()), ("started", pa.int64())]
    summary_schema = pa.schema(
        [("passengerId", pa.int64()), ("slice", pa.int32()), ("first_day", pa.int32()), ("last_day", pa.int32()),
         ("endings", pa.list_(pa.struct([("text", pa.string()), *way]))), ("closed", pa.struct(way)), ("paused", pa.struct(way))]
    )
    reaching_schema = pa.schema([("slice", pa.int32()), *way])
    part_schema = pa.schema(
        [("passengerId", pa.int64()), ("journey_no", pa.int64()), ("home", pa.string()), ("first_day", pa.int32()),
         ("last_day", pa.int32()), ("legs", pa.int64()), ("returned", pa.bool_())]
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The slice's first and last passenger; all others lie within it."""
        found: dict[int, _AnyEntry] = {}
        for batch in batches:
            ids = batch.column("passengerId").to_numpy()
            if not len(ids):
                continue
            head = next(iter(found), int(ids[0]))
            for passenger in dict.fromkeys((head, int(ids[-1]))):
                start, end = (int(np.searchsorted(ids, passenger, side)) for side in ("left", "right"))
                if start == end:
                    continue
                if passenger not in found:
                    found = {p: e for p, e in found.items() if p == head}
                    found[passenger] = _AnyEntry(max_gap)
                for leg in _legs(batch, start, end):
                    found[passenger].leg(*leg)
        here = TaskContext.get().partitionId()
        for passenger, entry in found.items():
            yield to_arrow([{"passengerId": passenger, "slice": here, **entry.summary()}], summary_schema)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Which journey reaches each slice, from the summaries in order."""
        passenger = None
        for batch in batches:
            reaching = []
            for row in batch.to_pylist():
                if row["passengerId"] != passenger:
                    passenger, state, last_day = row["passengerId"], {"open": False, "home": None, "started": 0}, row["first_day"]
                else:
                    if row["first_day"] - last_day > max_gap:
                        state = {**state, "open": False, "home": None}
                    reaching.append({"slice": row["slice"], **state})
                if state["open"]:
                    ending = next((e for e in row["endings"] if e["text"] == state["home"]), row["paused"])
                else:
                    ending = row["closed"]
                if ending is not None:  # else the journey goes on through the whole slice
                    state = {"open": ending["open"], "home": ending["home"], "started": state["started"] + ending["started"]}
                last_day = row["last_day"]
            if reaching:
                yield to_arrow(reaching, reaching_schema)

    in_order = ordered.mapInArrow(summarise, SUMMARY).repartition("passengerId").sortWithinPartitions("passengerId", "slice")
    reaching = {r["slice"]: r for r in in_order.mapInArrow(follow, REACHING).collect()}  # at most one row per slice

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = reaching.get(TaskContext.get().partitionId())
        passenger, journey = None, None
        for batch in batches:
            done = []
            for who, (day, start, end) in zip(batch.column("passengerId").to_pylist(), _legs(batch)):
                if who != passenger:
                    if journey is not None:
                        done.append(journey)
                    number, journey = 0, None
                    if passenger is None and before is not None:
                        number = before["started"]
                        if before["open"]:
                            journey = dict(passengerId=who, journey_no=number, home=before["home"], first_day=day,
                                           last_day=day, legs=0, returned=False)
                    passenger = who
                if journey is not None and day - journey["last_day"] > max_gap:
                    done.append(journey)
                    journey = None
                if journey is None:
                    number += 1
                    journey = dict(passengerId=who, journey_no=number, home=start, first_day=day, last_day=day, legs=0, returned=False)
                journey["last_day"] = day
                journey["legs"] += 1
                if end is not None and end == journey["home"]:
                    journey["returned"] = True
                    done.append(journey)
                    journey = None
            if done:
                yield to_arrow(done, part_schema)
        if journey is not None:
            yield to_arrow([journey], part_schema)

    return (
        ordered.mapInArrow(cut, PART)
        .groupBy("passengerId", "journey_no")
        .agg(
            F.max("home").alias("home"),
            F.date_from_unix_date(F.min("first_day")).alias("first_day"),
            F.date_from_unix_date(F.max("last_day")).alias("last_day"),
            F.sum("legs").alias("legs"),
            F.bool_or("returned").alias("returned"),
        )
    )
