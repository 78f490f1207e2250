"""Model jobs over current comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.functions.text import terms
from rankkit.operators import learn
from rankkit.operators.ranking import top_k_per_group
from rankkit.operators.tfidf import document_frequency, tfidf
from rankkit.plans.comment_jobs import current_comments, stop_words
from rankkit.session import run_dir, use_utc
from rankkit.sources import store

#: Comments written before this instant train the pick model; later ones are scored.
SCORING_START = "2026-05-01 00:00:00"
TOPICS = 20


def editors_pick_classifier(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, p_pick)`` for comments written from :data:`SCORING_START`
    on, scored by a model trained on earlier comments and stored first."""
    use_utc(spark)
    docs = learn.text_features(current_comments(spark, base), "comment_body")
    start = F.to_timestamp(F.lit(SCORING_START))
    model_dir = f"{run_dir(spark, 'pick_model')}/model"
    learn.train_classifier(docs.where(F.col("create_ts") < start), "editors_selection",
                           model_dir)
    return learn.score(model_dir, docs.where(F.col("create_ts") >= start), "comment_id")


def comment_topic_clusters(spark: SparkSession, base: str, k: int = TOPICS) -> DataFrame:
    """``(comment_id, topic, topic_terms)``: each current comment's topic and
    the five most characteristic non-stop terms of that topic (TF-IDF with
    topics as documents)."""
    work = run_dir(spark, "topics")
    docs = current_comments(spark, base).select("comment_id", terms("comment_body").alias("terms"))
    # The terms and topics are stored, as every step of the model reads them again.
    store.write_table(learn.without_stopwords(docs, stop_words(spark, base)), work, "terms")
    docs = store.read_table(spark, work, "terms")
    model = learn.topic_model(k).fit(docs)
    store.write_table(model.transform(docs).select("comment_id", "topic", "terms"), work, "topics")
    assigned = store.read_table(spark, work, "topics")
    toks = assigned.select("topic", F.explode("terms").alias("term"))
    tf = toks.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("tf"))
    weights = tfidf(tf, document_frequency(tf, "topic"),
                    assigned.select("topic").distinct().agg(F.count(F.lit(1))).scalar(),
                    doc_col="topic")
    top = top_k_per_group(weights, ["topic"], [F.col("weight").desc(), F.col("term")], 5)
    labels = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))),
                    lambda x: x["term"]).alias("topic_terms"))
    return (assigned.join(F.broadcast(labels), "topic", "left")
            .select("comment_id", F.col("topic").cast("int"), "topic_terms"))
