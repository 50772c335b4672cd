"""Ranking within groups and over a whole (aggregated) result; top-k with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """SQL ``rank()`` per group: ties share a rank and the next rank skips (1, 1, 3).

    Use on aggregated rows (one per entity and group), so each window partition is
    bounded by the entities of one group.
    """
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition).orderBy(*order)))


def rank_all(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over all rows, computed in parallel.

    Rows are range-partitioned on the sort key, so equal keys share a partition and the
    partitions come out in key order.  Each partition ranks its own rows; adding the number
    of rows in all earlier partitions gives the global rank.  The offsets table has one row
    per partition, so broadcasting it is bounded by the partition count, not the data.
    The ranged rows are checkpointed (to the shared checkpoint folder) so both uses read
    one materialized copy instead of recomputing the input."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__local", F.rank().over(Window.partitionBy("__pid").orderBy(*order)))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        local.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__local") + F.col("__offset")).cast("int"))
        .drop("__pid", "__local", "__offset")
    )


def rank_all_single_task(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rank()`` over an unpartitioned window (one task): the brute-force check for ``rank_all``."""
    return df.withColumn(name, F.rank().over(Window.orderBy(*order)))


def top_k(df: DataFrame, k: int, order: Sequence[Column], place: str = "place") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered operator: each task keeps its own top k
    and only k rows per task reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(place, F.row_number().over(Window.orderBy(*order)))
