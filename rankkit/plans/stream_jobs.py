"""Streaming jobs over the comment table, run to completion.

Each function streams the stored comment table through its query with a
fresh checkpoint folder, waits until every available row is processed, and
returns the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankkit.plans.comment_jobs import stop_words
from rankkit.session import configure, run_dir
from rankkit.streaming import comment_stream as cs
from rankkit.streaming.visits import run_visits


def _source(spark: SparkSession, base: str) -> str:
    configure(spark)
    return f"{base.rstrip('/')}/comments.parquet"


def streaming_comment_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every comment version exactly once, all columns as stored."""
    return cs.run_dedup(spark, _source(spark, base), run_dir(spark, "stream_dedup"))


def streaming_hourly_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, term, n)`` over counted first versions."""
    stream = cs.comment_stream(spark, _source(spark, base))
    counts = cs.hourly_term_counts(stream, stop_words(spark, base))
    return cs.run_windowed(spark, counts, ["term"], "n", run_dir(spark, "stream_hourly_terms"))


def streaming_article_comment_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(article_id, window_start, n)``: counted comments per article and hour."""
    stream = cs.comment_stream(spark, _source(spark, base))
    out = cs.run_windowed(spark, cs.article_comment_counts(stream), ["article_id"], "n",
                          run_dir(spark, "stream_article_counts"))
    return out.select("article_id", "window_start", "n")


def streaming_trending_terms(spark: SparkSession, base: str) -> DataFrame:
    """``(day, rank, term, n_comments)``: each day's twenty top terms."""
    stream = cs.comment_stream(spark, _source(spark, base))
    daily = cs.run_windowed(spark, cs.daily_term_comments(stream, stop_words(spark, base)),
                            ["term"], "n_comments", run_dir(spark, "stream_trending"))
    return cs.trending_terms(daily)


def streaming_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df)`` kept current as versions arrive, newer ones retracting
    the terms of older ones."""
    return cs.run_document_frequency(spark, _source(spark, base), stop_words(spark, base),
                                     run_dir(spark, "stream_document_frequency"))


def streaming_commenter_visits(spark: SparkSession, base: str) -> DataFrame:
    """``(user_id, visit_start, visit_end, n_comments, n_articles)``: each commenter's
    counted comments, grouped where at most 30 minutes lie between them."""
    return run_visits(spark, _source(spark, base), run_dir(spark, "stream_visits"))
