"""Cheap, bounded-memory estimates over the comment corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.functions.text import terms
from rankkit.operators.sketches import (approx_quantiles, count_min_frequency,
                                        distinct_estimate, heavy_hitters)
from rankkit.operators.tokens import remove_stopwords
from rankkit.plans.comment_jobs import comments, content_tokens, current_comments, stop_words

LENGTH_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_commenters(spark: SparkSession, base: str) -> DataFrame:
    """``(article_id, n_users_est)`` over all comment rows of each article."""
    return comments(spark, base).groupBy("article_id").agg(
        distinct_estimate("user_id").alias("n_users_est"))


def approx_top_terms(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """``(term, cf_est)``: the ``k`` most frequent non-stop terms, estimated."""
    return heavy_hitters(content_tokens(spark, base), k)


def approx_comment_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """``(q, n_terms)``: length quantiles of current comments, in terms."""
    lengths = current_comments(spark, base).select(
        F.size(terms("comment_body")).cast("bigint").alias("n_terms"))
    return approx_quantiles(lengths, "n_terms", LENGTH_QUANTILES).select(
        "q", F.col("value").alias("n_terms"))


def approx_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df_est)``: count-min upper bounds on each term's document frequency."""
    docs = current_comments(spark, base).select(
        "comment_id", F.explode(F.array_distinct(terms("comment_body"))).alias("term"))
    pairs = remove_stopwords(docs, stop_words(spark, base))
    return count_min_frequency(pairs).select("term", F.col("est").alias("df_est"))
