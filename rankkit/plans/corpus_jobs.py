"""The three corpus jobs over ``id TAB text`` line files, and search over them.

1. :func:`term_frequency_job` parses lines, counts non-stop terms per
   document id (repeated ids merge) and stores the counts, the corpus size
   and the refused lines.
2. :func:`document_frequency_job` reads the stored counts and stores the
   document frequency of each term.
3. :func:`tfidf_vectors_job` reads the three stored tables and writes one
   line of weighted terms per document.

Each stage reads only what the previous one stored, so the stages can run
as separate applications.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators.search import query_terms, search_sentences
from rankkit.operators.tfidf import document_frequency, term_frequency, tfidf, vector_lines
from rankkit.operators.tokens import remove_stopwords, tokenize
from rankkit.plans.comment_jobs import current_comments, stop_words
from rankkit.session import run_dir
from rankkit.sources import store
from rankkit.sources.corpus import corpus_line, corpus_size as _corpus_size
from rankkit.sources.corpus import parse_corpus, rejected_lines
from rankkit.sources.tables import table

log = logging.getLogger(__name__)


def corpus_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "corpus_lines")


def read_corpus(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, text)`` of every accepted line."""
    return parse_corpus(corpus_lines(spark, base))


def rejected_corpus_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write the refused lines to a quarantine folder, log their count and
    return the stored lines."""
    work = run_dir(spark, "corpus_quarantine")
    store.write_table(rejected_lines(corpus_lines(spark, base)), work, "rejected_lines")
    stored = store.read_table(spark, work, "rejected_lines")
    log.info("quarantined %d corpus lines in %s", stored.count(), work)
    return stored


def corpus_size(spark: SparkSession, base: str) -> DataFrame:
    """One row: accepted lines ``n_docs`` and refused lines ``n_rejected``."""
    return _corpus_size(corpus_lines(spark, base))


def run_term_frequency(spark: SparkSession, base: str, stats_dir: str) -> DataFrame:
    """Stage 1: store ``term_counts``, ``corpus_size`` and ``rejected_lines``."""
    lines = corpus_lines(spark, base)
    docs = parse_corpus(lines)
    toks = remove_stopwords(tokenize(docs, "doc_id", "text"), stop_words(spark, base))
    store.write_table(rejected_lines(lines), stats_dir, "rejected_lines")
    store.write_term_stats(stats_dir, tf=term_frequency(toks, "doc_id"),
                           size=_corpus_size(lines))
    tf, size = store.read_term_stats(spark, stats_dir, "term_counts", "corpus_size")
    row = size.first()
    log.info("corpus: %d documents, %d rejected lines", row["n_docs"], row["n_rejected"])
    return tf


def run_document_frequency(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Stage 2: read stored term counts, store ``document_frequency``."""
    (tf,) = store.read_term_stats(spark, stats_dir, "term_counts")
    store.write_term_stats(stats_dir, df=document_frequency(tf))
    return store.read_term_stats(spark, stats_dir, "document_frequency")[0]


def stored_weights(spark: SparkSession, stats_dir: str) -> DataFrame:
    """``(doc_id, term, tf, df, weight)`` from the three stored tables."""
    tf, df, size = store.read_term_stats(spark, stats_dir, "term_counts",
                                         "document_frequency", "corpus_size")
    return tfidf(tf, df, size.select("n_docs").scalar())


def run_tfidf_vectors(spark: SparkSession, stats_dir: str, out_dir: str) -> DataFrame:
    """Stage 3: overwrite ``out_dir`` with one weighted line per document."""
    lines = vector_lines(stored_weights(spark, stats_dir))
    lines.select("line").write.mode("overwrite").text(out_dir)
    stored = spark.read.text(out_dir)
    return stored.select(F.split("value", "\t", 2)[0].alias("doc_id"),
                         F.col("value").alias("line"))


def term_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, term, tf)`` as stored by stage 1."""
    return run_term_frequency(spark, base, run_dir(spark, "corpus_stats"))


def document_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df)`` as stored by stage 2 from stage 1's output."""
    stats = run_dir(spark, "corpus_stats")
    run_term_frequency(spark, base, stats)
    return run_document_frequency(spark, stats)


def tfidf_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, line)`` as written by stage 3 after stages 1 and 2."""
    stats = run_dir(spark, "corpus_stats")
    run_term_frequency(spark, base, stats)
    run_document_frequency(spark, stats)
    return run_tfidf_vectors(spark, stats, f"{stats}/vectors")


def search_sentence(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """``(query_id, position, doc_id, score)``: the ``k`` best corpus documents
    for every logged search sentence, from the stored corpus statistics."""
    stats = run_dir(spark, "corpus_stats")
    run_term_frequency(spark, base, stats)
    run_document_frequency(spark, stats)
    qterms = query_terms(table(spark, base, "search_queries"), stop_words(spark, base))
    return search_sentences(stored_weights(spark, stats), qterms, k)


def corpus_export_lines(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, line)``: current comments as corpus lines, written to a
    fresh folder and read back."""
    out = f"{run_dir(spark, 'corpus_export')}/lines"
    current = current_comments(spark, base)
    current.select(corpus_line("comment_id", "comment_body").alias("line")) \
        .write.mode("overwrite").text(out)
    stored = spark.read.text(out)
    return stored.select(F.split("value", "\t", 2)[0].cast("bigint").alias("comment_id"),
                         F.col("value").alias("line"))
