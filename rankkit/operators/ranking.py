"""Top-k per group and gap-free global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankkit.session import checkpoint_root


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep positions 1..k of each group under ``order`` (ties must be broken).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a huge group sends at most k rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int,
          rank_col: str = "position") -> DataFrame:
    """Global positions 1..k: a distributed take-ordered, then numbering k rows."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number every row 1..n under a total ``order`` without one big task.

    Rows are range-partitioned on the order, each range is numbered on its
    own, and a tiny table of per-range counts gives every range its offset.
    Only that table (one row per range) is broadcast. The partitioned rows
    are checkpointed once, so the counts and the numbering see the same
    ranges (range bounds come from sampling and could differ if recomputed).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    w = Window.partitionBy("_range").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, F.coalesce(F.col("_offset"), F.lit(0))
                        + F.row_number().over(w))
            .drop("_range", "_offset"))
