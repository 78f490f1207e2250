"""Stored term statistics and search indexes.

Each stored table is its own Parquet folder, so scoring and searching can
start from earlier output instead of re-tokenizing a corpus. Writes of term
statistics replace a folder whole; a search index keeps its earlier versions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a range of a stored index, about.
RANGE_ROWS = 4_000_000


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def write_table(df: DataFrame, base: str, name: str) -> str:
    """Overwrite ``base/name`` with ``df`` as Parquet; returns the path."""
    path = _path(base, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, base: str, name: str, what: str = "table") -> DataFrame:
    """Read ``base/name``; a missing folder raises a clear FileNotFoundError."""
    path = _path(base, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"no stored {what} at {path}") from err


def write_term_stats(base: str, tf: DataFrame | None = None, df: DataFrame | None = None,
                     size: DataFrame | None = None) -> None:
    """Store any of term counts (``tf``), document frequencies (``df``) and
    corpus size (``size``, one row ``n_docs``) under ``base``."""
    if tf is not None:
        write_table(tf, base, "term_counts")
    if df is not None:
        write_table(df, base, "document_frequency")
    if size is not None:
        write_table(size, base, "corpus_size")


def read_term_stats(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    """Read stored statistics by name: ``term_counts``, ``document_frequency``,
    ``corpus_size``."""
    return [read_table(spark, base, n, "term statistics") for n in names]


def write_index(index: DataFrame, size: DataFrame, base: str) -> None:
    """Store a search index and its corpus size as the current version.

    Both go to a new version folder. Only then is the version listed, so
    readers keep the previous index, whole, until the new one is complete.

    The index is range-partitioned and sorted on ``(term, doc_id)``: files
    are read in parallel, a very common term's postings are spread over
    several ranges, and Parquet row-group statistics on ``term`` let a
    single-term lookup skip most of the index. There are enough ranges for each to
    be sorted in little memory.
    """
    version = uuid.uuid4().hex
    n = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), index.count() // RANGE_ROWS + 1)
    ordered = index.repartitionByRange(n, "term", "doc_id").sortWithinPartitions("term", "doc_id")
    write_table(ordered, base, f"{version}/index")
    write_table(size, base, f"{version}/corpus_size")
    (index.sparkSession.range(1)
     .select(F.lit(version).alias("version"), F.current_timestamp().alias("completed"))
     .write.mode("append").parquet(_path(base, "versions")))


def read_index(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Load the newest complete index and its corpus size; fails clearly when absent."""
    versions = read_table(spark, base, "versions", "search index")
    version = versions.agg(F.max_by("version", "completed")).first()[0]
    return (read_table(spark, base, f"{version}/index", "search index"),
            read_table(spark, base, f"{version}/corpus_size", "search index corpus size"))
