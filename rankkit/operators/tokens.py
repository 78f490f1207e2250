"""Tokenization and stop-word removal as corpus-wide Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.text import term_counts, terms
from rankkit.operators.broadcast import broadcast_if_small


def tokenize(docs: DataFrame, id_col: str, text_col: str,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per term occurrence: ``(id_col, *keep, pos, term)``.

    ``pos`` is the 0-based order of the term in its document; documents
    without terms give no rows.
    """
    return docs.select(id_col, *keep,
                       F.posexplode(terms(text_col)).alias("pos", "term"))


def term_arrays(docs: DataFrame, id_col: str, text_col: str,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its ordered ``terms`` array (maybe empty)."""
    return docs.select(id_col, *keep, terms(text_col).alias("terms"))


def count_terms(docs: DataFrame, id_col: str, text_col: str,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id_col, *keep, term, tf)``: one row per distinct term of each row of ``docs``."""
    return docs.select(id_col, *keep, F.inline(term_counts(text_col)))


def remove_stopwords(tokens: DataFrame, stop: DataFrame,
                     term_col: str = "term") -> DataFrame:
    """Drop rows whose term is in ``stop`` (a cleaned ``(term)`` set).

    Other columns, positions included, are unchanged. The stop list is
    broadcast once its size is checked, so the token stream is never
    shuffled for this step.
    """
    stop = stop.select(F.col("term").alias(term_col))
    return (tokens.join(broadcast_if_small(stop), term_col, "left_anti")
            .select(*tokens.columns))
