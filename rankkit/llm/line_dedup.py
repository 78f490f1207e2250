"""Remove lines that many documents share: menus, licences, boilerplate."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.llm.tables import ROW, row_key

#: Copies of each common line's digest, so that the occurrences of one line
#: that a large share of all documents holds are matched by this many tasks.
SALTS = 16


def line_digests(texts: pa.Array, min_chars: pa.Array) -> pa.Array:
    """Per line a digest of its key; null where the key is too short."""
    least = min_chars[0].as_py() if len(min_chars) else 1
    out = []
    for text in texts.to_pylist():
        keys = (line.strip(" \t\n\v\f\r") for line in (text or "").split("\n"))
        out.append([hashlib.blake2b(key.encode().lower(), digest_size=16).digest()
                    if len(key) >= least else None for key in keys])
    return pa.array(out, pa.list_(pa.binary()))


def drop_common_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without ASCII white space at both ends, A-Z in
    lower case. Each row is a document: a line repeated inside one counts once,
    a repeated row counts again. Keys under ``min_chars`` characters stay.

    Lines are exploded and hashed, hashes counted, and the positions of common
    lines gathered per document, where the remaining lines are joined again in
    order. A null text is one empty line. Adds ``n_lines`` (before dropping)
    and ``n_dropped``; an empty table gives an empty table.
    """
    # bytes.lower() changes A-Z only.
    digests = F.arrow_udf(line_digests, "array<binary>")
    keyed = docs.select(*row_key(id_col, text_col),
                        digests(text_col, F.lit(min_chars)).alias("_lines"))
    common = (keyed.select(F.explode(F.array_distinct("_lines")).alias("_line"))
              .where("_line is not null")
              .groupBy("_line").count().where(F.col("count") >= min_docs)
              .select("_line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    dropped = (keyed.select(*ROW, F.posexplode("_lines").alias("_pos", "_line"))
               .where("_line is not null")
               .withColumn("_salt", F.pmod(F.col("_row_a") + F.col("_pos"), F.lit(SALTS)).cast("int"))
               .join(common, ["_line", "_salt"])
               .groupBy(*ROW).agg(F.collect_set("_pos").alias("_dropped")))
    lines = F.split(F.coalesce(text_col, F.lit("")), "\n", -1)
    kept = F.array_join(F.filter(
        lines, lambda _, i: ~F.coalesce(F.array_contains("_dropped", i), F.lit(False))), "\n")
    return (docs.select("*", *row_key(id_col, text_col)).join(dropped, ROW, "left")
            .withColumns({"n_lines": F.size(lines).cast("long"),
                          "n_dropped": F.greatest(F.size("_dropped"), F.lit(0)).cast("long"),
                          text_col: F.when(F.col("_dropped").isNull(), F.coalesce(text_col, F.lit("")))
                          .otherwise(kept)})
            .drop(*ROW, "_dropped"))
