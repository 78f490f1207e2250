"""Keeping link ranks current as new crawls arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators import graph, pagerank
from rankkit.plans.url_jobs import page_links
from rankkit.session import run_dir, use_utc
from rankkit.sources.links import usable_links
from rankkit.sources.parts import read_if_stored


def _previous(spark: SparkSession, work: str, month: dt.date) -> DataFrame:
    return spark.read.parquet(f"{work}/ranks/{month:%Y-%m}").select(
        F.col("url").alias("id"), F.col("rank").alias("prev_rank"))


def refresh_ranks(spark: SparkSession, links: DataFrame, work: str) -> DataFrame:
    """``(month, url, rank, prev_rank, iterations, converged)`` for every calendar month
    (UTC) of ``crawl_ts`` in which links were seen.

    A link once seen stays. Each month ranks all links seen so far, and starts from the
    ranks stored for the month before; new pages start at 1. A later call
    with the same ``work`` ranks the months after the last stored one, so a month should
    have ended before it is ranked. A stopped month goes on from its last round.
    """
    use_utc(spark)
    month = F.trunc("crawl_ts", "month")
    seen = (usable_links(links).groupBy(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
            .agg(F.min(month).alias("_first"), F.collect_set(month).alias("_months")))
    seen.write.mode("overwrite").parquet(f"{work}/links")
    seen = spark.read.parquet(f"{work}/links")
    months = [r[0] for r in seen.select(F.explode("_months")).distinct().orderBy("col").collect()]
    done = read_if_stored(spark, f"{work}/months")
    last = None if done is None else done.agg(F.max("month")).first()[0]
    for month in months:
        if last is not None and month <= last:
            continue
        edges = seen.where(F.col("_first") <= F.lit(month)).select("src", "dst")
        pages = graph.graph_nodes(edges, id_col="id")
        if last is None:
            start = pages.withColumn("prev_rank", F.lit(None).cast("double"))
        else:
            start = pages.join(_previous(spark, work, last), "id", "left")
        result = pagerank.iterate(spark, edges, start.select("id", F.coalesce("prev_rank", F.lit(1.0)).alias("rank")),
                                  f"{work}/iterations/{month:%Y-%m}")
        (result.ranks.join(start, "id").select(F.col("id").alias("url"), "rank", "prev_rank")
         .write.mode("overwrite").parquet(f"{work}/ranks/{month:%Y-%m}"))
        spark.createDataFrame([(month, result.iterations, result.converged)],
                              "month date, iterations int, converged boolean") \
            .coalesce(1).write.mode("append").parquet(f"{work}/months")
        last = month
    done = read_if_stored(spark, f"{work}/months")
    if done is None:
        return spark.createDataFrame([], "month date, url string, rank double, prev_rank double, "
                                         "iterations int, converged boolean")
    ranks = None
    for row in done.orderBy("month").collect():
        one = spark.read.parquet(f"{work}/ranks/{row.month:%Y-%m}").select(
            F.lit(row.month).alias("month"), "url", "rank", "prev_rank",
            F.lit(row.iterations).alias("iterations"), F.lit(row.converged).alias("converged"))
        ranks = one if ranks is None else ranks.unionByName(one)
    return ranks


def url_pagerank_monthly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Monthly link ranks of all crawled pages, each month going on from the last."""
    return refresh_ranks(spark, page_links(spark, base), run_dir(spark, "url_pagerank_refresh"))
