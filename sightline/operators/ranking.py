"""Ranking operators: global top-N, per-group top-k and a distributed global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import checkpoint_root


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Global top ``n``; planned as ``TakeOrderedAndProject`` (per-task top-n, then a merge)."""
    if n is None or n < 0:
        raise ValueError(f"top_n must be a non-negative integer, got {n!r}")
    return df.orderBy(*order).limit(n)


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """``k`` best rows per group, numbered 1..k.

    ``row_number() <= k`` over a partitioned window is planned with a
    ``WindowGroupLimit`` before the shuffle, so a group holding a large share of
    the rows contributes at most ``k`` rows per map task to the final window.
    """
    if k is None or k < 0:
        raise ValueError(f"k must be a non-negative integer, got {k!r}")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..N in ``order`` without funnelling rows into one task.

    Rows are range-partitioned on the ordering (balanced by sampling), numbered
    inside each range, and shifted by the row count of all earlier ranges.  The
    ranges are checkpointed first: sampling may choose other boundaries each
    time, and counts and numbers must come from the same ones.  The offset
    table has one row per range partition, so broadcasting it is bounded by the
    partition count, not by the data.  ``order`` must be total for the numbering
    to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .withColumn("_range_part", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy("_range_part").orderBy(*order)))
    sizes = ranged.groupBy("_range_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range_part",
        (F.sum("_n").over(Window.orderBy("_range_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range_part")
            .withColumn(rank_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local_rank"))
            .drop("_range_part", "_local_rank", "_offset"))
