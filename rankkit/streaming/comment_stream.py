"""Structured Streaming jobs over the live comment feed.

The feed is read as a file stream in arrival (``received_ts``) order. Jobs
keep their progress and state in a checkpoint folder, so a restarted query
continues where it stopped and counts nothing twice:

* sinks are either the exactly-once file sink or ``foreachBatch`` writers
  that overwrite one folder per batch id, so a replayed batch replaces its
  own output;
* state lives in the RocksDB state store; windowed state is dropped once
  the event-time watermark passes it.

Counted comments for the windowed jobs are first versions
(``update_ts = create_ts``), once per ``comment_id``, that arrive at most
:data:`MAX_LATENESS` after they were written. That test is a plain filter
on each row, so results do not depend on how rows fall into micro-batches;
the watermark of the same length only bounds the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.functions.text import terms
from rankkit.operators.broadcast import broadcast_if_small
from rankkit.operators.ranking import top_k_per_group

MAX_LATENESS = "6 hours"


def stream_source_path(path: str) -> str:
    """A glob that matches exactly ``path``, so a table stored as one file
    (not a folder) can be watched by the file stream source."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}" if name else path


def comment_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The comment table at ``path`` (file or folder) as a stream. A backlog is
    read in batches of ``max_files_per_trigger`` files."""
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(stream_source_path(path)))


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything available now to ``write`` batch by batch, then stop."""
    _run(stream.writeStream.foreachBatch(write), checkpoint)


def _batch_writer(out_dir: str):
    """A ``foreachBatch`` function writing each batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:09d}")
    return write


def _latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], value: str) -> DataFrame:
    """Merge update-mode batch outputs: per key, the value of the newest batch."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


# --- exactly-once version stream -------------------------------------------------

def dedup_versions(stream: DataFrame) -> DataFrame:
    """Pass each ``(comment_id, update_ts)`` once, however late a repeat is.

    Every key ever seen stays in state (the RocksDB store spills to disk).
    """
    return stream.dropDuplicates(["comment_id", "update_ts"])


def run_dedup(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Run :func:`dedup_versions` into a file sink under ``work``; returns it."""
    out = dedup_versions(comment_stream(spark, source))
    _run(out.writeStream.format("parquet").option("path", f"{work}/versions"),
         f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/versions")


# --- windowed counts -------------------------------------------------------------

def counted_comments(stream: DataFrame) -> DataFrame:
    """First versions arriving in time, once per comment."""
    on_time = stream.where((F.col("update_ts") == F.col("create_ts"))
                           & (F.col("received_ts")
                              <= F.col("create_ts") + F.expr(f"INTERVAL {MAX_LATENESS}")))
    return (on_time.withWatermark("create_ts", MAX_LATENESS)
            .dropDuplicates(["comment_id", "create_ts"]))


def hourly_term_counts(stream: DataFrame, stop: DataFrame) -> DataFrame:
    """``(window, term, n)``: non-stop term occurrences per hour of writing."""
    toks = counted_comments(stream).select(
        "create_ts", F.explode(terms("comment_body")).alias("term"))
    toks = toks.join(broadcast_if_small(stop), "term", "left_anti")
    return toks.groupBy(F.window("create_ts", "1 hour"), "term").agg(
        F.count(F.lit(1)).alias("n"))


def article_comment_counts(stream: DataFrame) -> DataFrame:
    """``(window, article_id, n)``: counted comments per article and hour."""
    return (counted_comments(stream)
            .groupBy(F.window("create_ts", "1 hour"), "article_id")
            .agg(F.count(F.lit(1)).alias("n")))


def daily_term_comments(stream: DataFrame, stop: DataFrame) -> DataFrame:
    """``(window, term, n_comments)``: counted comments using a term, per day."""
    toks = counted_comments(stream).select(
        "create_ts", F.explode(F.array_distinct(terms("comment_body"))).alias("term"))
    toks = toks.join(broadcast_if_small(stop), "term", "left_anti")
    return toks.groupBy(F.window("create_ts", "1 day"), "term").agg(
        F.count(F.lit(1)).alias("n_comments"))


def run_windowed(spark: SparkSession, counts: DataFrame, keys: list[str], value: str,
                 work: str) -> DataFrame:
    """Run an update-mode windowed count and merge its batches into final
    rows ``(window_start, *keys, value)``."""
    flat = counts.select(F.col("window.start").alias("window_start"), *keys, value)
    _run(flat.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{work}/updates")),
         f"{work}/checkpoint")
    return _latest_per_key(spark, f"{work}/updates", ["window_start", *keys], value)


def trending_terms(daily: DataFrame, k: int = 20) -> DataFrame:
    """``(day, rank, term, n_comments)``: the k terms used by most comments per day."""
    best = top_k_per_group(daily.withColumn("day", F.to_date("window_start")), ["day"],
                           [F.col("n_comments").desc(), F.col("term")], k)
    return best.select("day", F.col("rank").cast("int"), "term", "n_comments")


# --- document frequency with retractions -----------------------------------------

def newest_terms(stream: DataFrame) -> DataFrame:
    """``(comment_id, terms)``: the distinct terms of each comment's newest version so
    far. State holds one row per comment; a newer version replaces it."""
    version = F.struct(F.col("update_ts").alias("version"), F.array_distinct(terms("comment_body")).alias("terms"))
    return (stream.select("comment_id", version.alias("version")).groupBy("comment_id")
            .agg(F.max("version").alias("newest")).select("comment_id", F.col("newest.terms").alias("terms")))


def run_document_frequency(spark: SparkSession, source: str, stop: DataFrame,
                           work: str) -> DataFrame:
    """Run :func:`newest_terms` and count the comments of each non-stop term: ``(term, df)``.

    Every batch writes the comments it changed. Only the last row of a comment counts,
    so the terms of replaced versions are taken back."""
    newest = newest_terms(comment_stream(spark, source))
    _run(newest.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{work}/updates")),
         f"{work}/checkpoint")
    current = _latest_per_key(spark, f"{work}/updates", ["comment_id"], "terms")
    held = current.select(F.explode("terms").alias("term")).join(broadcast_if_small(stop), "term", "left_anti")
    return held.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
