"""Distributed ranking: 1-based positions in a total order, optionally per group.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task, and a window partitioned by a hot group (one tag on a third of all
bookmarks) does the same for that group.  :func:`rank_rows` instead

1. range-partitions the rows on ``(group, order)`` - the sampled bounds split
   a hot group over many partitions - and sorts within each partition;
2. numbers rows inside each partition with ``monotonically_increasing_id``
   (partition index in the high bits, row number in the low bits) and stores
   the numbered rows with ``checkpoint()``;
3. aggregates one small row per (partition, group) with the group's first
   local number and row count, and turns the counts into offsets with a
   running sum over the partitions of each group;
4. joins the offsets back and adds them to the local numbers.

Without groups the offset table has one row per partition, so it is
broadcast; with groups it has at most (groups + partitions) rows and the
join is left to adaptive execution.  The order must be total (end it with a
unique key) so that recomputing a partition reproduces the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkhoard.runtime import stored

_PART = "_rank_part"
_IDX = "_rank_idx"
_FIRST = "_rank_first"
_BEFORE = "_rank_before"
_CNT = "_rank_cnt"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_rows(df: DataFrame, order: Sequence[str | Column],
              group: Sequence[str] = (), name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` within ``group``."""
    group = list(group)
    order_cols = _cols(order)
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (df.repartitionByRange(parts, *[F.col(g) for g in group], *order_cols)
               .sortWithinPartitions(*[F.col(g) for g in group], *order_cols)
               .withColumn(_IDX, F.monotonically_increasing_id()))
    # The range bounds come from a random sample, so two evaluations of the
    # shuffle may cut partitions differently.  The numbered rows are written
    # once to the reliable checkpoint folder; both the offsets and the final
    # join read those stored numbers, also after a lost executor.
    keyed = stored(keyed).withColumn(_PART, F.shiftright(F.col(_IDX), 33))
    stats = keyed.groupBy(_PART, *group).agg(F.min(_IDX).alias(_FIRST),
                                             F.count(F.lit(1)).alias(_CNT))
    running = Window.partitionBy(*group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.select(_PART, *group, _FIRST,
                           F.coalesce(F.sum(_CNT).over(running), F.lit(0)).alias(_BEFORE))
    if not group:
        # One row per partition of the range shuffle: a proven size bound.
        offsets = F.broadcast(offsets)
    ranked = keyed.join(offsets, [_PART, *group])
    return (ranked.withColumn(name, (F.col(_IDX) - F.col(_FIRST) + F.col(_BEFORE) + 1)
                              .cast("long"))
                  .drop(_PART, _IDX, _FIRST, _BEFORE))


def rank_bounded(df: DataFrame, order: Sequence[str | Column],
                 name: str = "position") -> DataFrame:
    """Rank a result whose size has a fixed bound (a page, a top-k).

    The rows fit in one task by construction, so a plain window is used.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("long"))


def newest_first() -> list[Column]:
    """Creation time descending, then id descending: the listing order."""
    return [F.col("creation_time").desc(), F.col("id").desc()]
