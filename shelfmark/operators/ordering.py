"""Order-dependent numbering without a single-partition window.

``number_rows`` gives each row its 1-based position in (group, order) order. A global
``row_number()`` window would pull every row into one task, and a window partitioned by group
would do the same for a group holding a large share of the rows. Instead the rows are
range-partitioned on (group, order) so a large group spreads over many partitions, each partition
numbers its rows locally, and a small table of per-partition counts (at most partitions + groups
rows) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize

BATCH_SIZE = 100


def number_rows(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based position within its group in ``order_cols`` order.

    Rows equal in all sort columns (identical copies) take adjacent positions. The
    sorted rows are written once so that both passes see the same partitioning, and a lost executor
    does not force a new sort with different range bounds.
    """
    df = materialize(df)  # computed once, then sampled for the ranges and sorted
    keys = [*group_cols, *order_cols]
    ordered = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_ordering_pid", F.spark_partition_id())
                          .withColumn("_ordering_mid", F.monotonically_increasing_id()))
    stats = ordered.groupBy("_ordering_pid", *group_cols).agg(
        F.min("_ordering_mid").alias("_ordering_first"), F.count(F.lit(1)).alias("_ordering_n"))
    before = (Window.partitionBy(*group_cols).orderBy("_ordering_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = stats.withColumn("_ordering_before", F.coalesce(F.sum("_ordering_n").over(before), F.lit(0)))
    offsets = offsets.select(F.col("_ordering_pid").alias("_ordering_opid"),
                             *[F.col(c).alias(f"_ordering_group_{c}") for c in group_cols],
                             "_ordering_first", "_ordering_before")
    cond = F.col("_ordering_pid") == F.col("_ordering_opid")
    for c in group_cols:  # NULL-safe, so a NULL group is numbered too
        cond = cond & F.col(c).eqNullSafe(F.col(f"_ordering_group_{c}"))
    joined = ordered.join(offsets, cond, "inner")
    return (joined.withColumn(name, (F.col("_ordering_before") + F.col("_ordering_mid") - F.col("_ordering_first") + 1)
                              .cast("bigint"))
            .drop("_ordering_pid", "_ordering_mid", "_ordering_first", "_ordering_before", "_ordering_opid", *[f"_ordering_group_{c}" for c in group_cols]))


def assign_batches(df: DataFrame, order_cols: Sequence[str] = ("seq",),
                   group_cols: Sequence[str] = ("source_file",), size: int = BATCH_SIZE) -> DataFrame:
    """Number rows per group and cut them into consecutive batches of ``size`` rows.

    Adds ``position`` (from 1) and ``batch_id`` = floor((position - 1) / size); a group's last
    batch may be short.
    """
    numbered = number_rows(df, order_cols, group_cols, "position")
    return numbered.withColumn("batch_id", F.floor((F.col("position") - 1) / F.lit(size)).cast("bigint"))


def running_count_before(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str],
                         flag_col: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``flag_col`` (a boolean counts as 1/0) over the rows of the same
    group that come earlier in ``order``.

    Same scheme as ``number_rows``: range partitioning spreads a large group over many
    partitions, a window per (partition, group) counts locally, and per-partition totals (a small
    table) give each partition its offset.
    """
    df = materialize(df)
    keys = [*[F.col(c) for c in group_cols], *order]
    ordered = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_ordering_pid", F.spark_partition_id())
                          .withColumn("_ordering_mid", F.monotonically_increasing_id())
                          .withColumn("_ordering_w", F.col(flag_col).cast("bigint")))
    local = (Window.partitionBy("_ordering_pid", *group_cols).orderBy("_ordering_mid")
             .rowsBetween(Window.unboundedPreceding, -1))
    counted = ordered.withColumn("_ordering_local", F.coalesce(F.sum("_ordering_w").over(local), F.lit(0)))
    totals = ordered.groupBy("_ordering_pid", *group_cols).agg(F.sum("_ordering_w").alias("_ordering_n"))
    before = (Window.partitionBy(*group_cols).orderBy("_ordering_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("_ordering_before", F.coalesce(F.sum("_ordering_n").over(before), F.lit(0))).select(
        F.col("_ordering_pid").alias("_ordering_opid"), *[F.col(c).alias(f"_ordering_group_{c}") for c in group_cols], "_ordering_before")
    cond = F.col("_ordering_pid") == F.col("_ordering_opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_ordering_group_{c}"))
    return (counted.join(offsets, cond, "inner")
            .withColumn(name, (F.col("_ordering_before") + F.col("_ordering_local")).cast("bigint"))
            .drop("_ordering_pid", "_ordering_mid", "_ordering_w", "_ordering_local", "_ordering_before", "_ordering_opid",
                  *[f"_ordering_group_{c}" for c in group_cols]))


def with_previous(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str], values: Sequence[str],
                  name: str = "previous") -> DataFrame:
    """Add ``name``, a struct of the ``values`` of the row before in the same group's ``order``; NULL for a
    group's first row. A falling order gives the row after.

    Rows are range-partitioned, so a large group spreads over many partitions. Each partition looks back
    locally, and its first row takes the last row of the partition before from a table with one row for each
    partition. ``df`` is read twice (once to sample the ranges) and should come from a written table. Orders
    must be unique within a group.
    """
    keys = [*[F.col(c) for c in group_cols], *order]
    ordered = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_ordering_pid", F.spark_partition_id())
                          .withColumn("_ordering_mid", F.monotonically_increasing_id()))
    row = F.struct(*values)
    ends = ordered.groupBy("_ordering_pid").agg(
        F.min("_ordering_mid").alias("_ordering_first"),
        F.max_by(F.struct(F.struct(*group_cols).alias("group"), row.alias("row")), "_ordering_mid").alias("_ordering_last"))
    before = F.lag("_ordering_last").over(Window.orderBy("_ordering_pid"))  # one row for each partition
    borders = ends.select(F.col("_ordering_first").alias("_ordering_at"), before.alias("_ordering_border"))
    local = F.lag(row).over(Window.partitionBy("_ordering_pid", *group_cols).orderBy("_ordering_mid"))
    joined = ordered.withColumn("_ordering_local", local).join(borders, F.col("_ordering_mid") == F.col("_ordering_at"), "left")
    same = F.col("_ordering_border.group").eqNullSafe(F.struct(*group_cols))
    return (joined.withColumn(name, F.coalesce("_ordering_local", F.when(same, F.col("_ordering_border.row"))))
            .drop("_ordering_pid", "_ordering_mid", "_ordering_local", "_ordering_at", "_ordering_border"))
