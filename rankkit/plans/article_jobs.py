"""Per-article and per-section views of the comment corpus.

An article's document is the whole comment thread: the non-stop terms of
all its current comments together. A section's document is all comments on
its articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators.broadcast import broadcast_if_small
from rankkit.operators.ranking import top_k_per_group
from rankkit.operators.tfidf import document_frequency, tfidf
from rankkit.operators.tokens import count_terms, remove_stopwords
from rankkit.plans.comment_jobs import current_comments, stop_words
from rankkit.plans.url_jobs import articles, attach_rank, section, url_pagerank_job
from rankkit.session import run_dir
from rankkit.sources import store


def _grouped_tfidf(docs: DataFrame, group: str, stop: DataFrame) -> DataFrame:
    """TF-IDF with each ``group`` value's comments as one document; ``n_docs``
    counts the groups that have comments, with or without terms. The term counts are
    stored first, so that comments are tokenized once."""
    spark, stats = docs.sparkSession, run_dir(docs.sparkSession, "thread_terms")
    counts = remove_stopwords(count_terms(docs, "comment_id", "comment_body", keep=(group,)), stop)
    store.write_term_stats(stats, tf=counts.groupBy(group, "term").agg(F.sum("tf").alias("tf")))
    tf, = store.read_term_stats(spark, stats, "term_counts")
    store.write_term_stats(stats, df=document_frequency(tf, group))
    df = broadcast_if_small(*store.read_term_stats(spark, stats, "document_frequency"))
    n_docs = docs.select(group).distinct().agg(F.count(F.lit(1))).scalar()
    return tfidf(tf, df, n_docs, doc_col=group)


def article_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """``(article_id, term, tf, df, weight)`` over comment threads."""
    docs = current_comments(spark, base).select("comment_id", "article_id", "comment_body")
    return _grouped_tfidf(docs, "article_id", stop_words(spark, base))


#: Weights are compared at this many decimals when ranking, so values that
#: are equal in exact arithmetic (2 ln 27 and 6 ln 3) tie and fall to the term
#: order instead of to last-bit rounding noise.
RANK_DECIMALS = 9


def best_terms(weights: DataFrame, group: str, k: int) -> DataFrame:
    order = [F.round("weight", RANK_DECIMALS).desc(), F.col("term")]
    best = top_k_per_group(weights, [group], order, k)
    return best.select(group, F.col("rank").cast("int"), "term", "weight")


def top_terms_per_article(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """``(article_id, rank, term, weight)``: the most characteristic terms."""
    return best_terms(article_tfidf(spark, base), "article_id", k)


def top_terms_per_section(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """``(section, rank, term, weight)`` with sections as documents."""
    arts = articles(spark, base).select("article_id", section().alias("section"))
    docs = (current_comments(spark, base).select("comment_id", "article_id", "comment_body")
            .join(arts, "article_id").where(F.col("section").isNotNull())
            .select("comment_id", "section", "comment_body"))
    return best_terms(_grouped_tfidf(docs, "section", stop_words(spark, base)), "section", k)


def article_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per article: comments, editors' picks, recommendations,
    distinct commenters, link rank and top comment term."""
    arts = articles(spark, base)
    current = current_comments(spark, base)
    activity = current.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(F.col("editors_selection")).alias("n_picks"),
        F.sum(F.coalesce(F.col("recommendations").cast("bigint"), F.lit(0)))
        .alias("total_recommendations"),
        F.count_distinct("user_id").alias("n_users"))
    ranks = attach_rank(arts, url_pagerank_job(spark, base)).select("article_id", "rank")
    top = (top_terms_per_article(spark, base, k=1)
           .select("article_id", F.col("term").alias("top_term")))
    zero = F.lit(0).cast("bigint")
    return (arts.select("article_id")
            .join(activity, "article_id", "left")
            .join(ranks, "article_id", "left")
            .join(top, "article_id", "left")
            .select("article_id",
                    F.coalesce("n_comments", zero).alias("n_comments"),
                    F.coalesce("n_picks", zero).alias("n_picks"),
                    F.coalesce("total_recommendations", zero).alias("total_recommendations"),
                    F.coalesce("n_users", zero).alias("n_users"),
                    "rank", "top_term"))
