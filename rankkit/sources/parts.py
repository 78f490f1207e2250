"""A table of current rows, kept in parts that are replaced one by one.

Rows are divided by ranges of their key. As keys are given out over time, a day's
changes fall into few parts. They are either written again, or the changes are added to
them: then the newest row of each key is found when the part is read. What is written
goes to a folder of its own. One small file then lists it
together with the day it brings the table to, which switches readers over at
once: a stop before that leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators.comments import latest_versions

#: Keys that one part covers.
PART_KEYS = 1_000_000

#: Additions after which a part is written anew.
MOST_ADDITIONS = 24


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder ``path``, or None if nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class PartedTable:
    """The table in folder ``path``, with one row per ``key``, a whole number. Each
    part covers ``part_keys`` keys; a stored table must be opened with the same number.
    Of rows with the same key, the one with the greatest ``order`` is current.
    One process at a time may write to it."""

    def __init__(self, spark: SparkSession, path: str, key: str, part_keys: int = PART_KEYS,
                 order: str = "update_ts"):
        self.spark, self.path, self.key, self.order = spark, path, key, order
        self.part = F.floor(F.col(key) / part_keys)
        #: Number of the last complete version, 0 if there is none, and its day.
        self.version, self.day = 0, None
        #: The versions that hold the rows of each part: a whole one, and later additions.
        self.versions: dict[int, list[int]] = {}
        stored = read_if_stored(spark, f"{path}/versions")
        if stored is not None:
            whole = F.coalesce(F.max(F.when(~F.col("added"), F.col("version"))), F.lit(0)).alias("whole")
            for row in stored.groupBy("part").agg(F.max("version").alias("version"), F.max("day").alias("day"), whole,
                                                  F.collect_set("version").alias("all")).collect():
                if row.part is None:
                    self.version, self.day = row.version, row.day
                else:
                    self.versions[row.part] = sorted(v for v in row.all if v >= row.whole)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that hold, or would hold, the keys of ``rows``."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def read(self, parts: list[int] | None = None) -> DataFrame | None:
        """The current rows, of the given parts only; None if there are none."""
        stored = [part for part in (self.versions if parts is None else parts) if part in self.versions]
        if not stored:
            return None
        rows = self.spark.read.parquet(*(f"{self.path}/data/{version}/_part={part}"
                                         for part in stored for version in self.versions[part]))
        return latest_versions(rows, self.key, self.order) if any(len(self.versions[part]) > 1 for part in stored) else rows

    def add(self, rows: DataFrame, parts: list[int], day: dt.date | None) -> None:
        """Merge ``rows``, one per key, into ``parts``, all to which they belong, and set the
        table's day. Rows older than the current ones of their keys change nothing."""
        full = [part for part in parts if len(self.versions.get(part, [])) > MOST_ADDITIONS]
        if full:
            self.write(self.read(full), full, self.day)
        self._write(rows, parts, day, True)

    def write(self, rows: DataFrame, parts: list[int], day: dt.date | None) -> None:
        """Replace ``parts``, all to which ``rows`` belong, and set the table's day."""
        self._write(rows, parts, day, False)

    def _write(self, rows: DataFrame, parts: list[int], day: dt.date | None, added: bool) -> None:
        version = self.version + 1
        (rows.withColumn("_part", self.part).hint("rebalance", "_part")
         .write.mode("overwrite").partitionBy("_part").parquet(f"{self.path}/data/{version}"))
        listed = F.array(*(F.lit(part).cast("long") for part in [*parts, None]))
        (self.spark.range(0, 1, 1, 1)
         .select(F.lit(version).alias("version"), F.explode(listed).alias("part"), F.lit(day).cast("date").alias("day"),
                 F.lit(added).alias("added"))
         .write.mode("append").parquet(f"{self.path}/versions"))
        self.version, self.day = version, day
        for part in parts:
            self.versions[part] = [*(self.versions.get(part, []) if added else []), version]
