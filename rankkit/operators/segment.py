"""Splitting unspaced Han-script terms into dictionary words.

Each distinct Han-bearing term is segmented once, then joined back to its
occurrences. For a term of length L and a dictionary whose longest word has
M code points, every (offset, length <= M) substring is a candidate; an
equi-join with the (size-checked, broadcast) dictionary gives the longest
word starting at each offset. A left-to-right fold over the offsets then
takes the longest word at the current point, or one code point when none
matches, and continues after it. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.text import has_han
from rankkit.operators.broadcast import broadcast_if_small


def segment_terms(terms: DataFrame, words: DataFrame) -> DataFrame:
    """``(term, pieces)`` for every distinct term of ``terms`` (column ``term``).

    ``words`` is a cleaned ``(word, length)`` dictionary. Terms without a
    Han-script character are their own single piece.
    """
    distinct = terms.select("term").distinct()
    han = distinct.where(has_han("term"))
    plain = distinct.where(~has_han("term")).select("term", F.array("term").alias("pieces"))
    max_len = words.agg(F.coalesce(F.max("length"), F.lit(1))).scalar()
    n = F.char_length("term")
    cands = (han.select("term", F.explode(F.sequence(F.lit(0), n - 1)).alias("off"))
             .select("term", "off", F.explode(F.sequence(F.lit(1), max_len)).alias("len"))
             .where(F.col("off") + F.col("len") <= F.char_length("term"))
             .select("term", "off", "len",
                     F.substr("term", F.col("off") + 1, F.col("len")).alias("word")))
    dictionary = broadcast_if_small(words.select("word"))
    best = (cands.join(dictionary, "word")
            .groupBy("term", "off").agg(F.max("len").alias("len"))
            .groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("off", "len")))
                                 .alias("best")))
    start = F.struct(F.lit(0).alias("nxt"), F.array().cast("array<string>").alias("pieces"))

    def step(acc, i):
        length = F.coalesce(F.col("best")[i], F.lit(1))
        taken = F.struct((i + length).alias("nxt"),
                         F.concat(acc["pieces"],
                                  F.array(F.substr("term", i + 1, length))).alias("pieces"))
        return F.when(i == acc["nxt"], taken).otherwise(acc)

    walked = (han.join(best, "term", "left")
              .select("term", F.aggregate(F.sequence(F.lit(0), n - 1), start, step)["pieces"]
                      .alias("pieces")))
    return walked.unionByName(plain)


def segment_tokens(tokens: DataFrame, words: DataFrame,
                   keys: tuple[str, ...] = ("comment_id", "pos")) -> DataFrame:
    """``(*keys, piece_no, piece)``: one row per piece of every token. Only tokens with
    a Han-script character meet the dictionary; all others stay where they are."""
    han = tokens.where(has_han("term"))
    split = han.join(segment_terms(han, words), "term").select(*keys, F.posexplode("pieces").alias("piece_no", "piece"))
    whole = tokens.where(~has_han("term")).select(*keys, F.lit(0).alias("piece_no"), F.col("term").alias("piece"))
    return split.unionByName(whole)
