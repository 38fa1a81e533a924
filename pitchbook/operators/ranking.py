"""Positions, consecutive ids and per-group top-k, without single-partition windows.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  These operators reach the same results with a global sort or a small
histogram, so the work stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchbook.sources.sinks import cut_lineage


def consecutive_ids(df: DataFrame, order_by: Sequence[Column], name: str = "seq", start: int = 1) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` without gaps in ``order_by`` order.

    The rows are range-partitioned and sorted once; each row takes its place
    inside its partition, and the partitions' running row counts (one small row
    per partition) give the offsets.  The sorted rows are checkpointed so the
    offsets and the numbering see the same partitioning.
    """
    local = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
    )
    stored = cut_lineage(local)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy("_part").agg(F.count("*").alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    # One row per partition of the sort, so the broadcast is bounded by the partition count.
    numbered = stored.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def competition_rank(df: DataFrame, value: str, name: str = "position", descending: bool = True) -> DataFrame:
    """``1 +`` the number of rows with a larger ``value`` (smaller when ascending); ties share a rank.

    Built from the histogram of ``value``: one row per distinct value, whose
    running count gives the rank, joined back on the value.
    """
    hist = df.groupBy(value).agg(F.count("*").alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ahead = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, value)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered 1..k.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
