"""Exact ranks and tiles over large groups without one task per group.

A window partitioned by a coarse key (a month, or nothing at all) sends every
row of a group to one task. Here rows are range-partitioned on
(group, sort keys) instead, so a group may span many tasks; each task numbers
its rows in sort order, a small per-(task, group) count table gives each task
its offset, and rank = offset + position. The count table has at most one row
per task and group boundary, so it stays small whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

_ROW = "_rank_row_id"
_PART = "_rank_part"


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", size_col: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank of each row within its group, in `order`.

    `order` must be a total order inside each group (end it with a unique
    column). With `size_col`, the group's row count is added as well.
    """
    n = partitions or _partitions(df)
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_ROW, F.monotonically_increasing_id()))
    # Both the count table and the final numbering read the same rows.
    ranged = materialize(ranged)
    part = F.shiftright(F.col(_ROW), 33)
    stats = (ranged.groupBy(part.alias(_PART), *group_cols)
             .agg(F.min(_ROW).alias("_rank_first"), F.count(F.lit(1)).alias("_rank_cnt")))
    by_group = Window.partitionBy(*group_cols)
    stats = stats.withColumn(
        "_rank_offset",
        F.sum("_rank_cnt").over(by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
    if size_col:
        stats = stats.withColumn(size_col, F.sum("_rank_cnt").over(by_group))
    stats = stats.drop("_rank_cnt")
    # The offset table has at most one row per task plus one per group,
    # however many rows are ranked: ship it instead of shuffling them.
    joined = ranged.withColumn(_PART, part).join(F.broadcast(stats), [_PART, *group_cols], "inner")
    ranked = joined.withColumn(
        rank_col,
        (F.coalesce(F.col("_rank_offset"), F.lit(0)) + F.col(_ROW) - F.col("_rank_first") + 1).cast("long"))
    return ranked.drop(_ROW, _PART, "_rank_first", "_rank_offset")


def tile_of(rank: Column, size: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among `size` rows, as NTILE assigns
    it: the first (size mod tiles) tiles hold one row more than the rest."""
    q = F.floor(size / tiles)
    m = size - q * tiles
    big = m * (q + 1)
    first = F.ceil(rank / (q + 1))
    rest = m + F.ceil((rank - big) / q)
    return F.when(rank <= big, first).otherwise(rest).cast("int")
