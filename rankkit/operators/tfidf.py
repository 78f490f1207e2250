"""Term statistics and TF-IDF weights.

``weight = tf * ln(n_docs / df)`` with raw counts, natural log and no
smoothing. Every statistic is a grouped count with map-side partial
aggregation, so a very common term or a very long document never sends all
of its rows through one task unaggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankkit.functions.numbers import weight_entry


def term_frequency(tokens: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``(doc_col, term, tf)``: occurrences of each term in each document."""
    return tokens.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``(term, df)``: documents holding each term. ``tf`` is one row per pair."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def collection_frequency(tf: DataFrame) -> DataFrame:
    """``(term, cf, df)``: total occurrences and documents per term."""
    return tf.groupBy("term").agg(F.sum("tf").alias("cf"),
                                  F.count(F.lit(1)).alias("df"))


def scalar_count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery column.

    Spark runs the subquery once and inlines the value, so a one-row size
    table never needs a join.
    """
    return df.agg(F.count(F.lit(1))).scalar()


def tfidf(tf: DataFrame, df: DataFrame, n_docs: Column, doc_col: str = "doc_id",
          integer_ratio: bool = False) -> DataFrame:
    """``(doc_col, term, tf, df, weight)``.

    ``weight = tf * ln(n_docs / df)``. With ``integer_ratio`` the quotient
    is truncated to an integer first, so a term in more than half of the
    documents weighs 0. The join on ``term`` is left to the planner:
    adaptive execution broadcasts a small vocabulary and splits the
    partitions of very common terms.
    """
    if integer_ratio:
        ratio = F.expr("n_docs div df").cast("double")
    else:
        ratio = F.col("n_docs") / F.col("df")
    return (tf.join(df, "term")
            .withColumn("n_docs", n_docs)
            .select(doc_col, "term", "tf", "df",
                    (F.col("tf") * F.log(ratio)).alias("weight")))


def doc_vectors(weights: DataFrame, doc_col: str = "doc_id",
                out_col: str = "weights") -> DataFrame:
    """One row per document with a ``term -> weight`` map (zero weights kept)."""
    return weights.groupBy(doc_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias(out_col))


def formatted_entries(weights: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``(doc_col, term, entry)`` with ``entry = term_weight`` in US format."""
    return weights.select(doc_col, "term", weight_entry("term", "weight").alias("entry"))


def vector_lines(weights: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``(doc_col, line)``: ``id TAB term_weight TAB ...``, ending in a TAB.

    Terms are in ascending code-point order; a document's entries are
    gathered in one row, bounded by the document's own vocabulary.
    """
    entries = F.array_sort(F.collect_list(F.struct(
        F.col("term"), weight_entry("term", "weight").alias("entry"))))
    return (weights.groupBy(doc_col).agg(entries.alias("_entries"))
            .select(doc_col, F.concat(
                F.col(doc_col).cast("string"), F.lit("\t"),
                F.array_join(F.transform("_entries", lambda e: e["entry"]), "\t"),
                F.lit("\t")).alias("line")))
