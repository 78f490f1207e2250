"""Help for searches that find nothing because of their spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators.spelling import closest_terms
from rankkit.plans.comment_jobs import comment_document_frequency, query_terms
from rankkit.session import run_dir
from rankkit.sources import store


def search_term_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """``(term, n_queries, suggestion, distance, df)`` for every searched term that no
    comment holds; the last three are null where no spelling is close enough."""
    path = run_dir(spark, "search_term_suggestions")
    store.write_term_stats(path, df=comment_document_frequency(spark, base))
    vocabulary, = store.read_term_stats(spark, path, "document_frequency")
    missing = (query_terms(spark, base).groupBy("term").agg(F.count(F.lit(1)).alias("n_queries"))
               .join(vocabulary, "term", "left_anti"))
    store.write_table(missing, path, "missing_terms")
    missing = store.read_table(spark, path, "missing_terms")
    return missing.join(closest_terms(missing, vocabulary), "term", "left")
