"""Ranking helpers that stay distributed.

A window with no partition key moves every row into one task.  ``global_rank``
numbers a table 1..n without that: it range-partitions and sorts the rows,
stores the sorted table in the checkpoint folder so both passes see the same
partitioning, counts rows per partition (one row per partition), and adds each
partition's offset back with a broadcast join whose size is the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", dtype: str = "long") -> DataFrame:
    """Add ``name`` = 1-based position of each row under the total order ``order``.

    ``order`` must be total (end with a unique key) so ranks are reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        sorted_df.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_pid", "_off")
    )
    in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + in_part + 1).cast(dtype))
        .drop("_pid", "_mid", "_off")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank", offset: int = 0) -> DataFrame:
    """The first ``k`` rows after skipping ``offset``, numbered ``offset+1..``.

    ``orderBy().limit()`` plans as a per-partition top-k (TakeOrderedAndProject),
    so only k rows per task reach the final merge; numbering k rows in one task is
    then cheap.
    """
    head = df.orderBy(*order).limit(k + offset)
    w = Window.orderBy(*order)
    ranked = head.withColumn(name, F.row_number().over(w))
    if offset:
        ranked = ranked.filter(F.col(name) > offset)
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group; plans as a per-partition group limit
    followed by one shuffle on the group keys."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def rank_within(df: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its ``by`` group under
    ``order`` (which must be total within a group), without putting a whole
    group into one task.

    Rows are range-partitioned and sorted by (by, order) and stored in the
    checkpoint folder; a group may span many partitions, so each (group,
    partition) slice gets the count of the group's rows in earlier partitions
    as its offset.  The offsets table has one row per slice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(k) for k in by]
    sorted_df = (
        df.orderBy(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slices = sorted_df.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # One offsets row per (group, partition) slice; without groups that is one
    # row per partition, a size bounded by the partition count.
    if by:
        # NULL group keys form a group of their own, so match them null-safely.
        off = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in by], F.col("_pid").alias("_o_pid"), "_first", "_off")
        cond = F.col("_pid") == F.col("_o_pid")
        for k in by:
            cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
        joined = sorted_df.join(off, cond).drop(*[f"_o_{k}" for k in by], "_o_pid")
    else:
        joined = sorted_df.join(F.broadcast(offsets), ["_pid"])
    return joined.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_mid", "_first", "_off"
    )


def running(df: DataFrame, by: list[str], order: list[str], value: str, name: str, how: str = "sum", before: bool = False) -> DataFrame:
    """Add ``name`` = the sum or maximum (``how``) of ``value`` over the rows of the
    same ``by`` group up to each row under ``order`` (total within a group); with
    ``before`` the row itself does not count.  NULL where there is nothing to add up.

    Rows are sorted over all tasks, so a group of any size spans as many tasks as
    it needs.  Each task works on its own slice of a group; only a slice that
    continues a group from earlier partitions needs what came before.  A partition
    starts with at most one such slice, so that table has no more rows than there
    are partitions and is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    total, merged = {
        "sum": (F.sum, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))),
        "max": (F.max, F.greatest),
    }[how]
    ordered = df.orderBy(*by, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ordered.groupBy(*by, "_pid").agg(total(value).alias("_slice"))
        .withColumn("_carried", total("_slice").over(earlier))
        .filter(F.col("_carried").isNotNull())
        .select(*[F.col(k).alias(f"_r_{k}") for k in by], F.col("_pid").alias("_r_pid"), "_carried")
    )
    same = F.col("_pid") == F.col("_r_pid")
    for k in by:
        same = same & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    slice_rows = Window.partitionBy(*by, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    joined = ordered.withColumn("_within", total(value).over(slice_rows)).join(F.broadcast(carried), same, "left")
    return joined.withColumn(name, merged(F.col("_carried"), F.col("_within"))).drop(
        "_pid", "_within", "_carried", "_r_pid", *[f"_r_{k}" for k in by]
    )


def exact_percentiles(df: DataFrame, value: str, probs: dict[str, float], by: list[str] | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per ``by`` group, linearly interpolated
    between the values at 1-based positions floor and ceil of 1 + p (n - 1).

    Distributed: equal values are counted first, so a value that most rows have
    is one row.  The distinct values are sorted over many tasks; each task's
    total gives the positions its values start from, and only the values at the
    needed positions are kept.  Returns one row per group with ``n`` and one
    column per entry of ``probs``; NULL where n = 0.
    """
    by = by or []
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ordered = counted.orderBy(*by, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    slices = ordered.groupBy(*by, "_pid").agg(F.sum("_c").alias("_slice"))
    before = Window.partitionBy(*by, F.lit(0)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_off", F.coalesce(F.sum("_slice").over(before), F.lit(0)))
    totals = slices.groupBy(*by).agg(F.coalesce(F.sum("_slice"), F.lit(0)).cast("long").alias("n"))

    def matched(left: DataFrame, right: DataFrame, how: str = "inner", extra: tuple[str, ...] = ()) -> DataFrame:
        """Join on the groups, null-safe, and on ``extra``; without groups one side has one row."""
        names = [*by, *extra]
        renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in names}).withColumn("_one", F.lit(1))
        same = F.lit(1) == F.col("_one")
        for k in names:
            same = same & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        return left.join(renamed, same, how).drop("_one", *[f"_r_{k}" for k in names])

    running = Window.partitionBy(*by, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = matched(ordered.withColumn("_upto", F.sum("_c").over(running)), slices, extra=("_pid",))
    placed = matched(placed.withColumn("_upto", F.col("_upto") + F.col("_off")), F.broadcast(totals) if not by else totals)
    aggregates = []
    for name, p in probs.items():
        pos = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)

        def at(position: Column) -> Column:
            here = (F.col("_upto") - F.col("_c") < position) & (position <= F.col("_upto"))
            return F.max(F.when(here, F.col("_v")))

        low, high = at(F.floor(pos)), at(F.ceil(pos))
        aggregates.append((low + (high - low) * F.max(pos - F.floor(pos))).alias(name))
    return matched(totals, placed.groupBy(*by).agg(*aggregates), "left")
