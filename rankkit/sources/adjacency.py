"""Adjacency-line graph files: ``id rank link link ...`` per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankkit.functions.text import strip_controls


#: A decimal number, with or without an exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _finite_decimal(field: Column) -> Column:
    """The number a field states; null for other text, ``NaN`` and infinities."""
    value = F.when(field.rlike(_DECIMAL), field.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(page_id, rank, links)`` per non-blank line.

    Each line is stripped of code points up to U+0020 at both ends and split
    on runs of spaces and tabs: page id (64-bit integer), starting rank
    (decimal) and zero or more link ids, in line order with repeats. A line
    with only one field, or a field that is not a number of its kind, fails
    the whole job with an error naming the line. The check is a filter, so
    it runs even when a later step reads only some of the columns.
    """
    parsed = (lines.select(F.col(line_col).alias("_line"),
                           strip_controls(line_col).alias("_s"))
              .where(F.col("_s") != "")
              .select("_line", F.split("_s", r"[ \t]+").alias("_f"))
              .select("_line",
                      F.size("_f").alias("_n"),
                      F.get("_f", 0).try_cast("bigint").alias("page_id"),
                      _finite_decimal(F.get("_f", 1)).alias("rank"),
                      F.transform(F.slice("_f", 3, F.size("_f")),
                                  lambda x: x.try_cast("bigint")).alias("links")))
    bad = ((F.col("_n") < 2) | F.col("page_id").isNull() | F.col("rank").isNull()
           | F.exists("links", lambda x: x.isNull()))
    checked = parsed.where(
        F.when(bad, F.raise_error(F.concat(F.lit("malformed adjacency line: "),
                                           F.to_json(F.array("_line")))))
        .otherwise(F.lit(True)))
    return checked.select("page_id", "rank", "links")


def adjacency_lines(adjacency: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(id_col, line)``: ``id TAB rank``, then two spaces, then each link
    followed by two spaces. The rank text reads back as the same double."""
    links = F.array_join(F.transform("links", lambda x: F.concat(x.cast("string"), F.lit("  "))), "")
    return adjacency.select(id_col, F.concat(
        F.col(id_col).cast("string"), F.lit("\t"), F.col("rank").cast("string"),
        F.lit("  "), links).alias("line"))


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Overwrite ``path`` with one text line per row."""
    lines.select(line_col).write.mode("overwrite").text(path)
