"""Visits of commenters, kept up to date as the comment stream comes in.

Each batch joins its comments to the visits that were still open after the batch
before it and writes the result to a folder of its own: visits that no comment can
reach any more, and open ones. A batch that runs again after a stop reads the same
open visits and overwrites its own folder, so it counts no comment twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators.visits import BREAK, join_visits, single_visits
from rankkit.streaming.comment_stream import MAX_LATENESS, comment_stream, counted_comments, run_batches

#: Stored visits.
_SCHEMA = ("user_id long, visit_start timestamp, visit_end timestamp, n_comments long, "
           "articles array<string>, last_received timestamp, open boolean")


def _folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch={batch_id:09d}"


def _visit_writer(out_dir: str):
    """A ``foreachBatch`` function that carries open visits from batch to batch.

    Comments arrive in order of ``received_ts`` and at most :data:`MAX_LATENESS` after
    they were written. A visit that ended longer ago than that and a break, as seen
    from the latest arrival, is therefore complete.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = single_visits(batch)
        if batch_id > 0:
            before = batch.sparkSession.read.schema(_SCHEMA).parquet(_folder(out_dir, batch_id - 1))
            parts = parts.unionByName(before.where("open").drop("open"))
        visits = join_visits(parts)
        latest = visits.agg(F.max("last_received")).scalar()
        reach = F.col("visit_end") + F.expr(f"INTERVAL {BREAK}") + F.expr(f"INTERVAL {MAX_LATENESS}")
        visits.withColumn("open", reach >= latest).write.mode("overwrite").parquet(_folder(out_dir, batch_id))
    return write


def run_visits(spark: SparkSession, source: str, work: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Take in what has arrived at ``source`` since the last call with this ``work``
    folder; returns ``(user_id, visit_start, visit_end, n_comments, n_articles)`` of all
    visits so far."""
    stream = counted_comments(comment_stream(spark, source, max_files_per_trigger))
    run_batches(stream, _visit_writer(f"{work}/visits"), f"{work}/checkpoint")
    visits = spark.read.schema(f"{_SCHEMA}, batch long").parquet(f"{work}/visits")
    last = visits.agg(F.max("batch")).scalar()
    return visits.where(~F.col("open") | (F.col("batch") == last)).select(
        "user_id", "visit_start", "visit_end", "n_comments", F.size("articles").cast("long").alias("n_articles"))
