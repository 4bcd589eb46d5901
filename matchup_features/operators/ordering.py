"""Exact, gap-free positions in a sort order, without funnelling rows into one task.

``row_number()`` over a window without (or with a hot) partition key moves every
row of the group into a single task. Here the rows are range-partitioned on the
full sort key instead, so a huge group spreads over many tasks:

1. range-partition on ``group + order`` and sort within partitions;
2. freeze the result in the shared checkpoint folder, so that both passes below
   see the same sampled range bounds, even after an executor is lost;
3. tag each row with ``monotonically_increasing_id()``, whose documented layout is
   the partition index in the upper 31 bits and the row's place within the
   partition in the lower 33 bits;
4. count rows per (partition, group) - a table of at most partitions + groups
   rows - and turn the counts into offsets with a running sum per group;
5. position = rows of the group in earlier partitions + place within this
   partition's run of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.session import freeze

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _sort_key(c: str | Column, nulls_last: bool) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first()


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_sorted(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    num_partitions: int | None = None,
    nulls_last: bool = True,
) -> DataFrame:
    """``df`` range-partitioned and sorted on ``group + order``, frozen in the checkpoint folder.

    Freezing makes every later pass see the same sampled range bounds, even
    after an executor is lost. Rows may be filtered afterwards: a filter keeps
    each row in its partition and in its place, so :func:`positions` still
    applies.
    """
    keys = [_sort_key(c, False) for c in group_cols] + [_sort_key(c, nulls_last) for c in order_cols]
    n = _num_partitions(df, num_partitions)
    return freeze(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))


def positions(ranged: DataFrame, group_cols: Sequence[str], pos_col: str = "_pos",
              broadcast_stats: bool = True) -> DataFrame:
    """``ranged`` (from :func:`range_sorted`) plus the 0-based position of each row within its group."""
    group_cols = list(group_cols)
    tagged = (
        ranged.withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_tag"), _LOCAL_BITS))
        .withColumn("_local", F.col("_row_tag").bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    # The count table has at most one row per (partition, group); without groups
    # it is one row per partition, so a single window task over it is bounded.
    by_group = Window.partitionBy(*(group_cols or [F.lit(0)])).orderBy("_part")
    stats = (
        tagged.groupBy("_part", *group_cols)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first"))
        .withColumn(
            "_before",
            F.coalesce(F.sum("_rows").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(
            F.col("_part").alias("_s_part"),
            *[F.col(c).alias(f"_g_{i}") for i, c in enumerate(group_cols)],
            "_first",
            "_before",
        )
    )
    if broadcast_stats:
        stats = F.broadcast(stats)
    cond = F.col("_part") == F.col("_s_part")
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{i}"))
    joined = tagged.join(stats, cond, "inner")
    pos = (F.col("_before") + F.col("_local") - F.col("_first")).cast("long")
    return joined.select(*ranged.columns, pos.alias(pos_col))


def sorted_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    pos_col: str = "_pos",
    num_partitions: int | None = None,
    broadcast_stats: bool = True,
    nulls_last: bool = True,
) -> DataFrame:
    """``df`` plus ``pos_col``: the 0-based position of each row within its group.

    The order must be total within a group (add a unique tie-break column if it is
    not), otherwise tied rows get an arbitrary but gap-free order. Group keys
    match null-safely. ``broadcast_stats`` broadcasts the per-(partition, group)
    count table; pass False when the number of groups is unbounded.
    """
    ranged = range_sorted(df, group_cols, order_cols, num_partitions, nulls_last)
    return positions(ranged, group_cols, pos_col, broadcast_stats)
