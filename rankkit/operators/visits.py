"""Visits: a reader's comments with short breaks between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The longest break within a visit.
BREAK = "30 minutes"


def single_visits(comments: DataFrame) -> DataFrame:
    """Each comment as a visit of its own, to be joined by :func:`join_visits`."""
    return comments.select("user_id", F.col("create_ts").alias("visit_start"), F.col("create_ts").alias("visit_end"),
                           F.lit(1).cast("long").alias("n_comments"),
                           F.array_compact(F.array("article_id")).alias("articles"),
                           F.col("received_ts").alias("last_received"))


def _join(parts: DataFrame, *within: Column) -> DataFrame:
    """Join the parts of each user that lie at most :data:`BREAK` apart, looking only
    at parts that also agree in ``within``."""
    names = [f"_w{i}" for i in range(len(within))]
    parts = parts.select("*", *[c.alias(name) for c, name in zip(within, names)])
    ordered = Window.partitionBy("user_id", *names).orderBy("visit_start")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.col("visit_start") > F.max("visit_end").over(so_far) + F.expr(f"INTERVAL {BREAK}")
    return (parts.withColumn("_starts", F.coalesce(starts.cast("int"), F.lit(0)))
            .withColumn("_visit", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", *names, "_visit")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                 F.sum("n_comments").alias("n_comments"),
                 F.array_distinct(F.flatten(F.collect_set("articles"))).alias("articles"),
                 F.max("last_received").alias("last_received"))
            .drop(*names, "_visit"))


def join_visits(parts: DataFrame) -> DataFrame:
    """Join parts of visits, in any number and order, into whole visits.

    Parts are first joined within each clock hour and only then over all time, so
    that a user who writes without pause brings at most two rows an hour to the one
    task that sees all of that user's time.
    """
    return _join(_join(parts, F.date_trunc("hour", "visit_start")))
