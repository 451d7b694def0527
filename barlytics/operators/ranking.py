"""Ranking without funnelling a whole table through one task.

``row_number().over(Window.orderBy(...))`` with no partition key moves every row
into a single task.  :func:`global_rank` instead range-partitions the rows by the
ordering (a sampled, balanced sort), numbers rows inside each partition, and
adds the row counts of all earlier partitions.  Only one row per partition
passes through the single-task step.

:func:`top_k` is for short reports: ``orderBy().limit(k)`` plans as a per-task
top-k followed by a merge of at most ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.config import checkpointed


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must break ties)."""
    # Pin the range partitioning: the sorted rows are checkpointed, so the
    # partition ids the offsets are computed from cannot change on recomputation.
    placed = checkpointed(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = placed.withColumn("_pos", F.row_number().over(within))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered task is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("int"))
        .drop("_part", "_pos", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break ties), ranked 1..k."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark trims each group to k rows before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
