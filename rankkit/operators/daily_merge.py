"""Applying daily batches of arrivals to stored tables.

Two stored tables are kept current, one day of ``received_ts`` at a time:

* a *current rows* table, where a batch row replaces the stored row of its
  key when its version is newer and is inserted when the key is new
  (:func:`merge_daily`);
* *term statistics* for TF-IDF search, where a re-versioned document's old
  terms are retracted and its new terms added (:func:`apply_term_batches`).

The current-rows table is kept in parts by key (:mod:`rankkit.sources.parts`); a
day's rows are added to the parts they belong to, and a part is written anew, without
replaced rows, once many days have added to it. Term
statistics are kept as a log with one folder per kind of row and day; the
current state is the newest version of each document in the log.

Each day is recorded as applied once it is complete, and every call goes on after
the last recorded day. A day should therefore have ended before it is applied:
rows that arrive later with an applied day are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankkit.operators.broadcast import broadcast_if_small
from rankkit.operators.comments import latest_versions
from rankkit.operators.tfidf import term_frequency
from rankkit.sources.parts import PART_KEYS, PartedTable, read_if_stored


def stage_by_day(spark: SparkSession, rows: DataFrame, path: str, ts_col: str = "received_ts",
                 after=None) -> tuple[DataFrame | None, list]:
    """Copy the rows of all days after ``after``, partitioned by UTC day of ``ts_col``,
    so that each day's batch is read by partition pruning instead of a full scan.
    Returns the staged rows (column ``_day``) and their days in order."""
    new = F.lit(True) if after is None else F.col("_day") > F.lit(after)
    rows.withColumn("_day", F.to_date(ts_col)).where(new).hint("rebalance", "_day") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(path)
    staged = read_if_stored(spark, path)
    if staged is None:
        return None, []
    staged = staged.where(new)
    return staged, [r["_day"] for r in staged.select("_day").distinct().orderBy("_day").collect()]


def last_applied_day(spark: SparkSession, work: str):
    """The last day recorded as applied under ``work``, or None."""
    progress = read_if_stored(spark, f"{work}/progress")
    if progress is None:
        return None
    return progress.agg(F.max("day")).first()[0]


def _mark_applied(spark: SparkSession, work: str, day) -> None:
    spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(
        f"{work}/progress")


# --- current rows --------------------------------------------------------------------

def merge_daily(spark: SparkSession, initial: DataFrame, arrivals: DataFrame, work: str,
                key: str = "comment_id", version: str = "update_ts",
                ts_col: str = "received_ts", part_keys: int = PART_KEYS) -> DataFrame:
    """Keep the table under ``work`` current: start from ``initial`` (already one
    row per key), then merge ``arrivals`` one day of ``ts_col`` at a time.

    Returns the stored table. Calling again with the same ``work`` merges the days
    after the last merged one.
    """
    target = PartedTable(spark, f"{work}/target", key, part_keys, version)
    if not target.version:
        target.write(initial, target.parts_of(initial), None)
    staged, days = stage_by_day(spark, arrivals, f"{work}/arrivals", ts_col, target.day)
    if days:
        touched = {r["_day"]: r.parts for r in
                   staged.groupBy("_day").agg(F.collect_set(target.part).alias("parts")).collect()}
    for day in days:
        target.add(latest_versions(staged.where(F.col("_day") == F.lit(day)).drop("_day"), key, version), touched[day], day)
    current = target.read()
    return initial.limit(0) if current is None else current.select(*initial.columns)


def merge_rows(target: PartedTable, rows: DataFrame, parts: list[int], version: str, day) -> None:
    """Replace or add the newest version of each key in ``rows``, which lie in ``parts``."""
    current = target.read(parts)
    target.write(latest_versions(rows if current is None else current.unionByName(rows), target.key, version),
                 parts, day)


# --- term statistics -----------------------------------------------------------------

def apply_term_batches(spark: SparkSession, docs: DataFrame, doc_terms, work: str,
                       key: str = "comment_id", version: str = "update_ts",
                       ts_col: str = "received_ts",
                       stored: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write the term-statistic changes of every pending day under ``work/log``.

    ``doc_terms(rows)`` turns rows ``(key, ...)`` into ``(key, term)``
    occurrences (non-stop terms, one row per occurrence), or into ``(key, term, tf)`` if
    it counts them itself. A row takes effect
    when its key is new or its version is newer than the one before, and holds
    until the day of the next such row. All pending days are worked out in one
    pass with the day as a column. The log is partitioned by kind and day:
    ``version`` (the new versions), ``tf`` (their term counts) and ``df`` (+1
    for each new term, -1 for each term of a replaced version).

    Days after the last one recorded as applied are written again, whole, after
    a stop; rows of such days are never read before that.

    The versions that are replaced come from the whole log, unless ``stored`` finds
    them: given rows with the keys of the pending days, it returns the current
    ``(key, version, terms)`` of those keys, ``terms`` being a map with the terms as keys.
    """
    log = f"{work}/log"
    done = last_applied_day(spark, work)
    staged, pending = stage_by_day(spark, docs, f"{work}/arrivals", ts_col, done)
    if not pending:
        return
    daily = latest_versions(staged.withColumn("_key", F.struct(key, "_day")), "_key", version)
    if done is None:
        daily = daily.withColumn("_old", F.lit(None).cast("timestamp"))
    elif stored is not None:
        daily = daily.join(stored(staged.select(key)).select(
            key, F.col(version).alias("_old"), F.map_keys("terms").alias("_old_terms")), key, "left")
    else:
        applied = spark.read.parquet(log).where(F.col("day") <= F.lit(done))
        known = applied.where("kind = 'version'").groupBy(key).agg(F.max("version").alias("_old"))
        daily = daily.join(known, key, "left")
    by_day = Window.partitionBy(key).orderBy("_day")
    before = F.greatest("_old", F.max(version).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    changed = (daily.withColumn("_before", before)
               .where(F.col("_before").isNull() | (F.col(version) > F.col("_before")))
               .withColumn("_until", F.lead("_day").over(by_day)))
    doc = F.struct(F.col(key).alias("key"), F.col(version).alias("version"),
                   F.col("_day").alias("day"), F.col("_until").alias("until"))
    counts = doc_terms(changed.withColumn(key, doc))
    if "tf" not in counts.columns:
        counts = term_frequency(counts, key)
    tf = counts.select(F.col(key).alias("_doc"), "term", F.col("tf").alias("n")).persist()
    key_type = docs.schema[key].dataType
    none = {"key": F.lit(None).cast(key_type), "version": F.lit(None).cast("timestamp")}
    changes = tf.select("term", F.explode(F.array(
        F.struct(F.col("_doc.day").alias("day"), F.lit(1).alias("n")),
        F.struct(F.col("_doc.until").alias("day"), F.lit(-1).alias("n")))).alias("_c")).select("term", "_c.*")
    if done is not None and stored is not None:
        replaced = (changed.where(F.col("_before") == F.col("_old"))
                    .groupBy(key).agg(F.min("_day").alias("_on"), F.first("_old_terms").alias("_terms")))
        changes = changes.union(replaced.select(F.explode("_terms"), "_on", F.lit(-1)))
    elif done is not None:
        replaced = (changed.where(F.col("_before") == F.col("_old"))
                    .groupBy(key, F.col("_old").alias("version")).agg(F.min("_day").alias("_on")))
        changes = changes.union(applied.where("kind = 'tf'").join(replaced, [key, "version"])
                                .select("term", F.col("_on"), F.lit(-1)))
    rows = (
        changed.select(F.lit("version").alias("kind"), F.col("_day").alias("day"), key,
                       F.col(version).alias("version"), F.lit(None).cast("string").alias("term"),
                       F.lit(None).cast("long").alias("n"))
        .union(tf.select(F.lit("tf"), "_doc.day", "_doc.key", "_doc.version", "term", "n"))
        .union(changes.where("day is not null").groupBy("day", "term").agg(F.sum("n").alias("n"))
               .select(F.lit("df"), "day", none["key"], none["version"], "term", "n")))
    rows.hint("rebalance", "kind", "day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("kind", "day").parquet(log)
    tf.unpersist()
    spark.createDataFrame([(day,) for day in pending], "day date").write.mode("append").parquet(
        f"{work}/progress")


def current_term_stats(spark: SparkSession, work: str, key: str = "comment_id"
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(tf, df, n_docs)`` from the log: term counts of each document's newest
    version, summed document-frequency changes and the number of documents."""
    log = spark.read.parquet(f"{work}/log").where(
        F.col("day") <= F.lit(last_applied_day(spark, work)))
    versions = log.where(F.col("kind") == "version").select(key, "version")
    newest = versions.groupBy(key).agg(F.max("version").alias("version"))
    # Few versions are replaced, so that looking for those leaves the counts where they are.
    edited = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max("version").alias("_newest")).where("_n > 1")
    replaced = versions.join(edited, key).where("version < _newest").select(key, "version")
    tf = (log.where(F.col("kind") == "tf").join(broadcast_if_small(replaced), [key, "version"], "left_anti")
          .select(F.col(key).alias("doc_id"), "term", F.col("n").alias("tf")))
    df = (log.where(F.col("kind") == "df").groupBy("term")
          .agg(F.sum("n").alias("df")).where(F.col("df") > 0))
    n_docs = newest.agg(F.count(F.lit(1)).alias("n_docs"))
    return tf, df, n_docs
