"""A compact snapshot of the term statistics that daily merges log.

The log of :func:`~rankkit.operators.daily_merge.apply_term_batches` grows with every
day, and finding the current version of a document in it means reading it all. The
snapshot holds one row per document, in parts by id, beside the document frequencies and
the number of documents. Folding adds the days logged since: it reads and rewrites only
the parts that hold their documents. The old snapshot stays in use until the new one
is complete, and the log is never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators.daily_merge import last_applied_day, merge_rows
from rankkit.sources import store
from rankkit.sources.parts import PART_KEYS, PartedTable


class TermSnapshot:
    """The snapshot of the statistics stored under ``work``."""

    def __init__(self, spark: SparkSession, work: str, key: str = "comment_id",
                 version: str = "update_ts", part_keys: int = PART_KEYS):
        self.spark, self.work, self.key, self.version = spark, work, key, version
        self.folder = f"{work}/snapshot"
        self.table = PartedTable(spark, self.folder, key, part_keys, version)

    @property
    def day(self) -> dt.date | None:
        """The last folded day."""
        return self.table.day

    def rows(self) -> DataFrame:
        """``(key, version, terms)`` of all documents; ``terms`` maps each term to its
        number of occurrences."""
        rows = self.table.read()
        if rows is None:
            return self.spark.createDataFrame(
                [], f"{self.key} long, {self.version} timestamp, terms map<string, long>")
        return rows.select(self.key, self.version, "terms")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows of the documents whose keys are in ``keys``, from their parts only."""
        rows = self.table.read(self.table.parts_of(keys))
        if rows is None:
            return self.rows().limit(0)
        return rows.select(self.key, self.version, "terms").join(keys.select(self.key).distinct(), self.key, "left_semi")

    def totals(self) -> tuple[DataFrame, int]:
        """``(term, df)`` and the number of documents."""
        df, size = store.read_term_stats(self.spark, f"{self.folder}/totals/{self.table.version}",
                                         "document_frequency", "corpus_size")
        return df, size.first()["n_docs"]

    def fold(self, until: dt.date | None = None) -> None:
        """Fold the logged days that are not in the snapshot yet, up to ``until``."""
        number, folded = self.table.version, self.table.day
        last = last_applied_day(self.spark, self.work)
        until = last if until is None or last is None else min(until, last)
        if until is None or (folded is not None and folded >= until):
            return
        log = self.spark.read.parquet(f"{self.work}/log").where(F.col("day") <= F.lit(until))
        if folded is not None:
            log = log.where(F.col("day") > F.lit(folded))
        newest = log.where("kind = 'version'").groupBy(self.key).agg(F.max("version").alias("version"))
        terms = (log.where("kind = 'tf'").join(newest, [self.key, "version"]).groupBy(self.key)
                 .agg(F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("terms")))
        nothing = F.create_map().cast("map<string, long>")
        changes = newest.join(terms, self.key, "left").select(
            self.key, F.col("version").alias(self.version), F.coalesce("terms", nothing).alias("terms"))
        totals = f"{self.folder}/totals/{number + 1}"
        store.write_table(changes, totals, "changes")
        changes = store.read_table(self.spark, totals, "changes")

        added = changes.join(self.lookup(changes), self.key, "left_anti").count()
        df = log.where("kind = 'df'").select("term", F.col("n").alias("df"))
        n_docs = 0
        if number:
            before, n_docs = self.totals()
            df = df.unionByName(before)
        df = df.groupBy("term").agg(F.sum("df").alias("df")).where("df > 0")
        store.write_term_stats(totals, df=df, size=self.spark.createDataFrame([(n_docs + added,)], "n_docs long"))
        merge_rows(self.table, changes, self.table.parts_of(changes), self.version, until)
