"""Reading the stored tables and the small word lists.

Tables are Parquet folders or files named ``<name>.parquet`` under a base
path. Word lists (stop words, segmentation dictionary) arrive as typed text
and are cleaned here into the sets the operators use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.functions.text import strip_controls


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stop_list(stop_words: DataFrame, column: str = "term") -> DataFrame:
    """Clean stop words into a distinct lower-case set ``(term)``.

    Entries are stripped of code points up to U+0020 at both ends and
    lower-cased; entries that become empty are dropped.
    """
    term = F.lower(strip_controls(column))
    return (stop_words.select(term.alias("term"))
            .where(F.col("term") != "")
            .distinct())


def dictionary_words(dictionary: DataFrame, column: str = "word") -> DataFrame:
    """Clean a segmentation dictionary into ``(word, length)``.

    Words are stripped of code points up to U+0020 at both ends; empty ones
    are dropped; case and characters are otherwise kept. ``length`` counts
    Unicode code points.
    """
    word = strip_controls(column)
    return (dictionary.select(word.alias("word"))
            .where(F.col("word") != "")
            .distinct()
            .select("word", F.char_length("word").cast("int").alias("length")))


#: Stop words for callers without a list of their own.
DEFAULT_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these", "they",
    "this", "to", "was", "will", "with",
)


def default_stop_list(spark: SparkSession) -> DataFrame:
    """:data:`DEFAULT_STOP_WORDS` as a clean ``(term)`` set."""
    return spark.createDataFrame([(word,) for word in DEFAULT_STOP_WORDS], "term string")
