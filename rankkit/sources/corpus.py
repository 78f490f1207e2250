"""Corpus files of ``id TAB text`` lines.

A line is stripped of code points up to U+0020 at both ends and split on
TAB, keeping empty fields. It is accepted when it has at least two fields:
``doc_id`` is the first and ``text`` the second, each stripped the same
way; later fields are dropped. So ``5 TAB TAB x`` is accepted with empty
text while ``6 TAB`` is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankkit.functions.text import strip_controls


def _fields(line_col: str) -> Column:
    return F.split(strip_controls(line_col), "\t", -1)


def accepted(line_col: str = "line") -> Column:
    """True for a line the corpus parser accepts, false for any other, null
    ones included."""
    return F.coalesce(F.size(_fields(line_col)) >= 2, F.lit(False))


def parse_corpus(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(doc_id, text)`` per accepted line; repeats and repeated ids kept."""
    parts = lines.select(_fields(line_col).alias("_f"))
    return (parts.where(F.size("_f") >= 2)
            .select(strip_controls(F.get("_f", 0)).alias("doc_id"),
                    strip_controls(F.get("_f", 1)).alias("text")))


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The refused lines, unchanged, repeats kept."""
    return lines.where(~accepted(line_col)).select(line_col)


def corpus_size(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: ``n_docs`` (accepted lines) and ``n_rejected``."""
    ok = accepted(line_col)
    return lines.agg(F.count_if(ok).alias("n_docs"), F.count_if(~ok).alias("n_rejected"))


def corpus_line(id_col: Column | str, text_col: Column | str) -> Column:
    """``id TAB text`` with every TAB, CR and LF of the text turned into a
    space; a null text is empty."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    t = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.concat(i.cast("string"), F.lit("\t"),
                    F.translate(F.coalesce(t, F.lit("")), "\t\r\n", "   "))
