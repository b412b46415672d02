"""Pairing the members of a group, with hot groups split across tasks.

Co-travel analyses pair every two passengers who share a flight. A plain
self-join on the flight key sends each flight's rows to one task and emits
all pairs there; a flight key that holds a large share of the rows (a busy
flight number pooled over many dates, a placeholder passenger) turns that
task into the whole job.

``pair_members`` therefore:

1. expects one row per (group, member) -- callers aggregate copies first, so
   a member's repeated rows become a count rather than extra join rows;
2. finds the hot groups, those with more than ``hot_rows`` members, as a
   top-``max_hot_keys`` list whose size is bounded by that parameter and so
   can be broadcast;
3. salts each hot group: the left side puts each member into one of ``fan``
   buckets by a hash of the member, the right side is repeated once per
   bucket, and the join key gains the bucket number. Every unordered pair
   still meets exactly once -- at the bucket of its left member -- but the
   group's pairs are produced by ``fan`` tasks instead of one;
4. shares one scan between the two join sides, which read the same member
   aggregate and so reuse its shuffle; the hot-group pass reads a pruned
   copy (group and member columns only).

Groups that are not hot join on their key alone, with no repetition. Adaptive
query execution's skew-join split stays on as a second line of defence for
groups beyond the hot list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.operators.shares import deal, tasks_for

DEFAULT_HOT_ROWS = 20_000
DEFAULT_MAX_FAN = 256
DEFAULT_MAX_HOT_KEYS = 1_000
DEFAULT_HEAVY_ROWS = 100_000
LIST_TASKS = 8
DEFAULT_PAIRS_PER_TASK = 3_000_000


def hot_groups(
    items: DataFrame,
    keys: Sequence[str],
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_fan: int = DEFAULT_MAX_FAN,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Groups with more than ``hot_rows`` rows and the number of buckets for each.

    At most ``max_hot_keys`` rows, the largest groups first, so the result is
    safe to broadcast whatever the input size. Only the member keys are
    read, so when ``items`` is an aggregate this pass runs a pruned copy of it
    (a distinct of the group and member columns).
    """
    return (
        items.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(hot_rows))
        .orderBy(F.col("_rows").desc())
        .limit(max_hot_keys)
        .select(
            *keys,
            F.least(F.ceil(F.col("_rows") / F.lit(hot_rows)), F.lit(max_fan)).cast("int").alias("_fan"),
        )
    )


def totals(rows: DataFrame, keys: Sequence[str]) -> tuple[float, float]:
    """How many rows there are, and how many pairs the rows of each group make."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = sizes.agg(F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()
    return found[0] or 0, found[1] or 0


def pair_members(
    items: DataFrame,
    keys: Sequence[str],
    member: str = "passengerId",
    carry: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_fan: int = DEFAULT_MAX_FAN,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    including: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Every pair of members sharing a group, the smaller member first.

    ``including`` names a boolean column, never null: only pairs with at least one
    member where it is true are made. Such a member comes first, and the smaller
    one if it holds for both.

    ``items`` has one row per group and member, with non-null keys and member.
    The result has the group ``keys``, ``member_1`` < ``member_2``, and each
    ``carry`` column twice, suffixed ``_1`` and ``_2``.

    ``tasks`` sets how many tasks join them, for more members than the session's
    shuffle partitions can sort in memory.

    Both sides read the same member aggregate; its shuffle is shared, so
    the log is scanned and aggregated once. The join itself is a plain
    equi-join on (keys, bucket) and keeps adaptive execution's skew split.
    """
    keys = list(keys)
    hot = hot_groups(items, keys, hot_rows, max_fan, max_hot_keys)
    tagged = items.join(F.broadcast(hot), keys, "left").withColumn(
        "_fan", F.coalesce(F.col("_fan"), F.lit(1))
    )
    first, apart = tagged, F.col("member_1") < F.col("member_2")
    if including:
        first = tagged.where(including)
        apart = apart | ~F.col("_both")
    left = first.select(
        *keys,
        F.col(member).alias("member_1"),
        *[F.col(c).alias(f"{c}_1") for c in carry],
        F.pmod(F.xxhash64(F.col(member)), F.col("_fan").cast("long")).cast("int").alias("_bucket"),
    )
    right = tagged.select(
        *keys,
        F.col(member).alias("member_2"),
        *[F.col(c).alias(f"{c}_2") for c in carry],
        *([F.col(including).alias("_both")] if including else []),
        F.explode(F.sequence(F.lit(0), F.col("_fan") - 1)).alias("_bucket"),
    )
    if tasks:
        left, right = (side.repartition(tasks, *keys, "_bucket") for side in (left, right))
    return (
        left.join(right, keys + ["_bucket"], "inner")
        .where(apart)
        .drop("_bucket", "_both")
    )


def meetings(
    rows: DataFrame,
    keys: Sequence[str],
    member: str = "passengerId",
    hot_rows: int = DEFAULT_HOT_ROWS,
    heavy_rows: int = DEFAULT_HEAVY_ROWS,
    tasks_per_partition: int = LIST_TASKS,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    **skew,
) -> DataFrame:
    """Every two rows of a group with different members, dealt so that a pair's are in one task.

    The result has the group ``keys``, ``member_1``, ``member_2`` and ``times``, how
    many row pairs it stands for. Two members always come in the same order, which
    need not be that of their ids, so grouping by both needs no further shuffle.

    Pairs travel as lists: each row takes along the members after it in its group,
    which needs a fraction of the room of single pairs. Members with more than
    ``heavy_rows`` rows come last, so that no task gets all companions of such a
    member. Groups with more than ``hot_rows`` rows would make long lists;
    :func:`pair_members` splits them. Both kinds are few, at most one for each
    such number of rows, and are broadcast.
    """
    keys = list(keys)
    rows = rows.select(*keys, member)

    def larger(by: list[str], limit: int) -> DataFrame:
        return F.broadcast(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > F.lit(limit)))

    hot, heavy = larger(keys, hot_rows).drop("_rows"), larger([member], heavy_rows)
    place = F.struct(F.coalesce("_rows", F.lit(0)).alias("rows"), F.col(member).alias("id"))
    total, total_pairs = totals(rows, keys)
    grouped = deal(rows.join(hot, keys, "left_anti").join(heavy, member, "left"), total, *keys).groupBy(*keys)
    placed = grouped.agg(F.sort_array(F.collect_list(place))["id"].alias("_ids"))
    lists = placed.select(*keys, "_ids", F.posexplode("_ids").alias("_at", "member_1")).select(
        *keys, "member_1", F.slice("_ids", F.col("_at") + 2, F.size("_ids")).alias("_others"), F.lit(1).cast("long").alias("times")
    )
    counted = rows.join(hot, keys, "left_semi").groupBy(*keys, member).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.join(heavy, member, "left").withColumn("at", F.coalesce("_rows", F.lit(0))).drop("_rows")
    pairs = pair_members(counted, keys, member, ["n", "at"], hot_rows=hot_rows, **skew)
    # lists are small but unfold into many pairs, which a task should be able to count in memory
    spark = rows.sparkSession
    tasks = max(tasks_per_partition * int(spark.conf.get("spark.sql.shuffle.partitions")), tasks_for(spark, total_pairs, pairs_per_task))
    ends = F.array("member_1", "member_2")
    ordered = F.when(F.col("at_1") > F.col("at_2"), F.reverse(ends)).otherwise(ends)
    single = pairs.select(*keys, ordered[0].alias("member_1"), F.array(ordered[1]).alias("_others"), (F.col("n_1") * F.col("n_2")).alias("times"))
    dealt = lists.where(F.size("_others") > 0).union(single).repartition(tasks, "member_1")
    met = dealt.select(*keys, "member_1", F.explode("_others").alias("member_2"), "times")
    return met.where(F.col("member_1") != F.col("member_2"))
