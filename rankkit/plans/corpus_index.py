"""Term index of a raw corpus file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rankkit.operators.tfidf import document_frequency, term_frequency, tfidf
from rankkit.operators.tokens import remove_stopwords, tokenize
from rankkit.session import run_dir
from rankkit.sources.corpus import corpus_size, parse_corpus, rejected_lines
from rankkit.sources.tables import default_stop_list, table

log = logging.getLogger(__name__)


def corpus_index(spark: SparkSession, base: str, stop: DataFrame | None = None) -> DataFrame:
    """``(doc_id, term, tf, df, weight)`` for the corpus lines.

    ``stop`` is a clean ``(term)`` set; without one the default list is used.
    Lines that share an id are one document for the counts, while the corpus
    size counts every accepted line. Refused lines are stored and their number
    is logged.
    """
    lines = table(spark, base, "corpus_lines")
    folder = run_dir(spark, "corpus_index")
    size = corpus_size(lines)
    rejected_lines(lines).write.parquet(f"{folder}/rejected")
    log.warning("%d corpus lines refused, stored in %s/rejected", size.first()["n_rejected"], folder)
    tokens = remove_stopwords(tokenize(parse_corpus(lines), "doc_id", "text"),
                              default_stop_list(spark) if stop is None else stop)
    term_frequency(tokens).write.parquet(f"{folder}/term_counts")
    tf = spark.read.parquet(f"{folder}/term_counts")
    return tfidf(tf, document_frequency(tf), size.select("n_docs").scalar())
