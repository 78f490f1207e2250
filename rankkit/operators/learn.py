"""Text models on Spark ML: an editors'-pick classifier and topic clusters.

Topic features are the corpus tokenizer's terms hashed into a fixed-width
sparse vector (no vocabulary is gathered on the driver) and weighted by
inverse document frequency. The pick classifier uses the length of a
comment in terms and in distinct terms: on held-out comments these score
better than hashed term vectors, which overfit rare words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.text import terms

CLUSTER_FEATURES = 1 << 14


def text_features(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``terms`` (the term array), ``log_len`` (log of 1 + term count)
    and ``log_distinct`` (log of 1 + distinct term count)."""
    return (docs.withColumn("terms", terms(text_col))
            .withColumn("log_len", F.log1p(F.size("terms").cast("double")))
            .withColumn("log_distinct",
                        F.log1p(F.size(F.array_distinct("terms")).cast("double"))))


def without_stopwords(docs: DataFrame, stop: DataFrame) -> DataFrame:
    """``docs`` with the terms of the stop list ``(term)`` left out of the array ``terms``."""
    words = [row.term for row in stop.collect()]
    remover = StopWordsRemover(inputCol="terms", outputCol="_kept", stopWords=words, caseSensitive=True)
    return remover.transform(docs).withColumn("terms", F.col("_kept")).drop("_kept")


def pick_classifier() -> Pipeline:
    """Logistic regression on the comment's length features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=["log_len", "log_distinct"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
    ])


def train_classifier(train: DataFrame, label_col: str, model_dir: str) -> PipelineModel:
    """Fit the classifier on ``train`` (with :func:`text_features`) and save it."""
    labelled = train.withColumn("label", F.col(label_col).cast("double"))
    model = pick_classifier().fit(labelled)
    model.write().overwrite().save(model_dir)
    return model


def score(model_dir: str, docs: DataFrame, id_col: str) -> DataFrame:
    """``(id_col, p_pick)`` from the model stored in ``model_dir``."""
    model = PipelineModel.load(model_dir)
    return model.transform(docs).select(
        id_col, vector_to_array("probability")[1].alias("p_pick"))


def topic_model(k: int, seed: int = 7) -> Pipeline:
    """Unit-length hashed TF-IDF vectors clustered by k-means (cosine-like)."""
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=CLUSTER_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30,
               initMode="random"),
    ])
