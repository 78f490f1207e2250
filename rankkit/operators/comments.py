"""Reducing the comment feed to its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at most, on average, to find the newest versions.
TASK_ROWS = 100_000


def latest_versions(comments: DataFrame, key: str = "comment_id",
                    version: str = "update_ts") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Redelivered rows share key and version and are identical, so any of them
    may stand for the group. Filtering ``row_number() == 1`` lets Spark put a
    partial per-key limit before the shuffle, so repeats and superseded
    versions are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (comments.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def dealt_by_key(rows: DataFrame, key: str = "comment_id", task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` with those of each ``key`` in one partition, before anything is ordered.

    There are more partitions than usual if the number of rows asks for it, so neither the
    size of the table nor that of its files decides how much text a task must hold. What
    one task can hold is left as it is."""
    parts = rows.count() // task_rows + 1
    if parts == 1:
        return rows
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, key) if parts > usual else rows.repartition(key)
