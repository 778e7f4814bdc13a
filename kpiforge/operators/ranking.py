"""Distributed positions (1-based row numbers in value order) without a single-task window.

``Window.orderBy`` with no partition key moves every row to one task. Instead:

1. range-partition the rows on (group keys, value) and sort each partition;
2. ``monotonically_increasing_id`` then encodes (partition index, offset in partition);
3. rows per partition (one small row per partition and group) give each partition's starting
   position via a cumulative sum, joined back to the rows.

The numbered rows are checkpointed to the shared checkpoint folder before the counts are taken, so
the counts and the offsets come from the same materialised partitioning even if a task is re-run.
Rows with equal values get consecutive positions in an unspecified order; callers only use the
values at positions (quantiles, QQ pairs, order statistics), which ties do not change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.sources.storage import ensure_checkpoint_dir, materialize

_OFFSET_BITS = 33

#: One-row-per-group tables up to this many rows are broadcast.
MOST_BROADCAST_GROUPS = 100_000


def positions(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group, ordered by
    ``value`` ascending (NULLs first)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A hash of the whole row breaks ties, so a value shared by a large share of the rows is spread
    # over several range partitions instead of landing in one task.
    # Rows that are equal throughout are told apart by their number in a written copy.
    keyed = materialize(df.withColumns({"_tb": F.xxhash64(*df.columns), "_row": F.monotonically_increasing_id()}))
    keys = [*by, value, "_tb", "_row"]
    ranged = (keyed.repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys])
              .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys]))
    mid = F.monotonically_increasing_id()
    numbered = (ranged.withColumn("_mid", mid)
                .withColumn("_part", F.shiftright("_mid", _OFFSET_BITS))
                .withColumn("_off", F.col("_mid").bitwiseAND(F.lit((1 << _OFFSET_BITS) - 1)))
                .drop("_mid")
                .checkpoint(eager=True))
    # Per partition and group: how many rows, and the offset of the group's first row there (a
    # group's rows are contiguous within a partition), so positions restart at 1 in every group.
    per_part = (numbered.groupBy("_part", *by)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_off").alias("_first")))
    w = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if not by:
        w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # Without group keys this side has one row per partition, a fixed bound, so it is broadcast;
    # with keys its size follows the number of groups and the optimizer picks the join.
    starts = starts if by else F.broadcast(starts)
    return (numbered.join(starts, ["_part", *by])
            .withColumn(name, F.col("_start") + F.col("_off") - F.col("_first") + 1)
            .drop("_part", "_off", "_start", "_first", "_tb", "_row"))


def rows_before(counted: DataFrame, value: str, count: str, by: Sequence[str] = (), name: str = "before") -> DataFrame:
    """Add ``name``: the rows with a smaller ``value`` in the same ``by`` group, for a table with one
    row per group and value and the ``count`` of rows that hold it.

    A value is one row here however many rows hold it, so the range partitions stay even."""
    parts = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(counted.repartitionByRange(parts, *by, value).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part", *by).agg(F.sum(count).alias("_n"))
              .select("_part", *by, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("_part", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_inside", F.coalesce(F.sum(count).over(inside), F.lit(0)))
            .join(starts, ["_part", *by]).withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_part", "_start", "_inside"))


def join_group_rows(rows: DataFrame, groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join ``groups``, which has one row per ``by`` group, to all ``rows``. It is broadcast while it is
    small, so few groups do not gather the rows in few tasks."""
    if not by:
        return rows.crossJoin(F.broadcast(groups))
    groups = materialize(groups)
    return rows.join(F.broadcast(groups) if groups.count() <= MOST_BROADCAST_GROUPS else groups, list(by))
