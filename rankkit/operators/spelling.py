"""Closest known spellings of unknown terms, by edit distance.

A term of L code points may differ from its suggestion by at most L / 3 edits. Cut
into one part more than that, at least one part is found unchanged in the
suggestion, moved by no more than the edits on its side. So only terms that share such a
part at such a place are compared, and never all pairs of terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.operators.broadcast import broadcast_if_small

#: A term of L code points has parts of L / (L div 3 + 1) of them, never more than this.
LONGEST_PART = 3


def part_places(terms: DataFrame) -> DataFrame:
    """``(term, edits, part, size, at)``: where in a spelling of ``size`` code points a
    part of ``term`` may stand, counted from 1. Terms under three code points have none."""
    length = F.char_length("term")
    parts = (terms.select("term", length.alias("_n"), F.floor(length / 3).cast("int").alias("edits"))
             .where("edits > 0")
             .select("*", F.explode(F.sequence(F.lit(0), "edits")).alias("_i"))
             # The first parts are the shorter ones where the term does not divide evenly.
             .withColumn("_short", F.expr("edits + 1 - _n % (edits + 1)"))
             .withColumn("_from", F.expr("_i * (_n div (edits + 1)) + greatest(0, _i - _short)"))
             .withColumn("_length", F.expr("_n div (edits + 1) + if(_i >= _short, 1, 0)")))
    return (parts.select("*", F.explode(F.expr("sequence(-edits, edits)")).alias("_longer"))
            .withColumn("_low", F.expr("greatest(-_i, _longer - (edits - _i))"))
            .withColumn("_high", F.expr("least(_i, _longer + (edits - _i))"))
            .where("_low <= _high")
            .select("*", F.explode(F.sequence("_low", "_high")).alias("_shift"))
            .select("term", "edits", F.substr("term", F.col("_from") + 1, F.col("_length")).alias("part"),
                    (F.col("_n") + F.col("_longer")).alias("size"), (F.col("_from") + F.col("_shift") + 1).alias("at"))
            .where("at >= 1"))


def closest_terms(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(term, suggestion, distance, df)`` for each of the distinct ``terms`` that has a
    spelling in ``vocabulary`` (term, df) within a third of its length.

    The distance counts inserted, deleted and replaced code points. Of equally close
    spellings that of the largest df is taken, then the first by code points.
    """
    spelling = vocabulary.select(F.col("term").alias("suggestion"), "df", F.char_length("term").alias("size"))
    pieces = (spelling.select("*", F.explode(F.sequence(F.lit(1), "size")).alias("at"))
              .select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_PART), F.expr("size - at + 1"))))
                      .alias("_length"))
              .select("suggestion", "df", "size", "at", F.substr("suggestion", "at", "_length").alias("part")))
    close = (pieces.join(broadcast_if_small(part_places(terms)), ["size", "at", "part"])
             .withColumn("distance", F.levenshtein("term", "suggestion"))
             .where("distance <= edits"))
    best = F.min(F.struct("distance", (-F.col("df")).alias("_rarity"), "suggestion"))
    return (close.groupBy("term").agg(best.alias("_best"))
            .select("term", "_best.suggestion", "_best.distance", (-F.col("_best._rarity")).alias("df")))
