"""How readers take part: activity by section and month, reply threads, and what
new links to an article bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.functions.urls import normalize_url
from rankkit.operators.running import totals_before
from rankkit.operators.threads import reply_threads
from rankkit.plans.comment_jobs import current_comments
from rankkit.plans.url_jobs import articles, section, url_link_cleaning
from rankkit.session import run_dir, use_utc


def comment_activity_cube(spark: SparkSession, base: str) -> DataFrame:
    """Comments, editors' picks and distinct commenters by section, comment type and
    month, with all subtotals and the grand total.

    ``by_section``, ``by_type`` and ``by_month`` tell a subtotal from a group whose
    value is null, such as comments on articles without a section. Comments are
    counted per article, type, month and user before they meet the articles and are
    repeated for the eight groupings.
    """
    use_utc(spark)
    per_user = (current_comments(spark, base)
                .groupBy("article_id", "comment_type", F.trunc("create_ts", "month").alias("month"), "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("editors_selection").alias("picks")))
    sections = articles(spark, base).select("article_id", section().alias("section"))
    return (per_user.join(sections, "article_id", "left").cube("section", "comment_type", "month")
            .agg((F.grouping("section") == 0).alias("by_section"), (F.grouping("comment_type") == 0).alias("by_type"),
                 (F.grouping("month") == 0).alias("by_month"), F.sum("n").alias("n_comments"),
                 F.sum("picks").alias("n_picks"), F.count_distinct("user_id").alias("n_users"))
            .where("n_comments > 0")
            .select("by_section", "by_type", "by_month", "section", "comment_type", "month",
                    "n_comments", "n_picks", "n_users"))


def comment_threads(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, root_id, depth, n_replies, n_below)`` for every current comment:
    where its thread starts, how deep it stands and what hangs below it."""
    replies = current_comments(spark, base).select(F.col("comment_id").alias("id"), F.col("parent_id").alias("parent"))
    return reply_threads(spark, replies, run_dir(spark, "comment_threads")).select(
        F.col("id").alias("comment_id"), F.col("root").alias("root_id"), "depth", "n_replies", "n_below")


def link_comment_lift(spark: SparkSession, base: str) -> DataFrame:
    """``(src_url, dst_url, article_id, first_seen, n_before, n_after)``: comments on an
    article in the day before and the day after a link to its page was first seen.

    Both are differences of the article's comment totals at three moments, so a
    popular article's comments are never joined with all links to it.
    """
    pages = (articles(spark, base).select("article_id", normalize_url("web_url").alias("dst_url"))
             .where("dst_url is not null"))
    moments = url_link_cleaning(spark, base).join(pages, "dst_url").select(
        "article_id", "src_url", "dst_url", "first_seen", F.explode(F.array(F.lit(-24), F.lit(0), F.lit(24))).alias("hours"))
    moments = moments.withColumn("at", F.col("first_seen") + F.make_dt_interval(hours=F.col("hours")))
    written = current_comments(spark, base).select("article_id", F.col("create_ts").alias("at"), F.lit(1).alias("n"))

    def total(hours: int):
        return F.sum(F.when(F.col("hours") == hours, F.col("total")))

    return (totals_before(written, moments, "article_id").groupBy("src_url", "dst_url", "article_id", "first_seen")
            .agg((total(0) - total(-24)).alias("n_before"), (total(24) - total(0)).alias("n_after")))
