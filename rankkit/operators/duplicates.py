"""Grouping comments whose bodies are the same text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.text import normalize_spacing


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, group_id, n_copies)`` for documents whose text, lower-cased
    with white-space runs collapsed and ends stripped, equals another's.

    Bodies are grouped by the SHA-256 digest of the normalized text, so
    shuffles move 32-byte keys rather than whole comments. Groups are counted
    with partial aggregation, so a group holding a third of all rows is
    summed map-side; only groups with two or more members are joined back,
    and adaptive execution splits a hot group's partition.
    """
    norm = normalize_spacing(text_col)
    keyed = (docs.where(norm.isNotNull() & (norm != ""))
             .select(id_col, F.unhex(F.sha2(norm, 256)).alias("_digest")))
    groups = (keyed.groupBy("_digest")
              .agg(F.min(id_col).alias("group_id"), F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") > 1))
    return keyed.join(groups, "_digest").select(id_col, "group_id", "n_copies")
