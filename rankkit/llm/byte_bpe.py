"""Byte-level BPE encoding of document texts, and decoding back to bytes."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankkit.llm.pretokens import PATTERN, PRETOKEN
from rankkit.llm.tables import ROW, row_key


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The vocabulary of a file with one ``base64(token) rank`` per line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN.replace(r"\p{White_Space}", r"\s")
                             .replace(r"\P{White_Space}", r"\S"),
                             mergeable_ranks=ranks, special_tokens={})


def _encoder(rank_file: str):
    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoding(rank_file)
        ids = [bpe.encode_to_numpy(text or "", disallowed_special=()) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, flat)

    return F.arrow_udf(encode, "array<int>")


def _boundaries(chunk_chars: int):
    """Pre-token starts of a chunk in the stretch it shares with the chunk
    before, and in the one it shares with the next, as offsets in the text. The
    latter leaves out starts after white space: how a run of white space splits
    depends on what follows it, so no piece may end in one."""
    def find(chunks: pa.Array, numbers: pa.Array) -> pa.Array:
        head, tail = [], []
        for text, number in zip(chunks.to_pylist(), numbers.to_pylist()):
            starts = [m.start() for m in PRETOKEN.finditer(text)]
            shift = number * chunk_chars
            shared = len(text) - chunk_chars
            head.append([s + shift for s in starts if s <= max(shared, 0)])
            tail.append([s + shift for s in starts if s >= chunk_chars and not text[s - 1].isspace()])
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.list_(pa.int32())) for x in (head, tail)], ["head", "tail"])

    return F.arrow_udf(find, "struct<head array<int>, tail array<int>>")


def _spans(cuts: Column, length: Column) -> Column:
    starts, ends = F.concat(F.array(F.lit(0)), cuts), F.concat(cuts, F.array(length))
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", id_col: str = "doc_id",
           chunk_chars: int = 32_768, overlap_chars: int = 2_048) -> DataFrame:
    """Add ``token_ids`` (array of int), the encoding of the whole text without
    special tokens. ``rank_file`` must exist on every executor.

    Texts over ``chunk_chars`` are cut into chunks that overlap, and the chunks
    are pre-tokenized in parallel. Splitting is memoryless: from the first
    boundary that two neighbours both find in their shared stretch they agree,
    so the text is cut at the first not after white space, and the pieces are encoded in parallel. Where two
    chunks share no boundary, the rest of the text stays one piece. A null or
    empty text has no tokens.
    """
    to_ids = _encoder(rank_file)
    text = F.coalesce(text_col, F.lit(""))
    short = docs.where(F.length(text) <= chunk_chars).withColumn("token_ids", to_ids(text_col))
    long = docs.where(F.length(text) > chunk_chars).select("*", *row_key(id_col, text_col))
    texts = long.select(*ROW, F.col(text_col).alias("_text")).dropDuplicates(ROW)
    last = F.floor((F.length("_text") - 1) / chunk_chars).cast("int")
    chunks = texts.select(*ROW, F.posexplode(F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.col("_text").substr(i * chunk_chars + 1, F.lit(chunk_chars + overlap_chars))
    )).alias("_chunk", "_part")).repartition(*ROW, "_chunk")
    found = chunks.select(*ROW, "_chunk", _boundaries(chunk_chars)("_part", "_chunk").alias("_b"))
    shared = F.array_intersect(
        F.lag("_b.tail").over(Window.partitionBy(*ROW).orderBy("_chunk")), "_b.head")
    cuts = (found.select(*ROW, "_chunk", F.array_min(shared).alias("_cut")).where("_chunk > 0")
            .groupBy(*ROW).agg(
                F.sort_array(F.collect_list(F.struct("_chunk", "_cut"))).alias("_cuts"),
                F.min(F.when(F.col("_cut").isNull(), F.col("_chunk"))).alias("_unsure")))
    sure = F.filter("_cuts", lambda c: F.col("_unsure").isNull() | (c["_chunk"] < F.col("_unsure")))
    encoded = (texts.join(cuts, ROW)
               .select(*ROW, "_text", F.posexplode(_spans(
                   F.transform(sure, lambda c: c["_cut"]), F.length("_text"))).alias("_n", "_span"))
               .select(*ROW, "_n", F.col("_text").substr(
                   F.col("_span.start") + 1, F.col("_span.end") - F.col("_span.start")).alias("_piece"))
               .repartition(*ROW, "_n").select(*ROW, "_n", to_ids("_piece").alias("_ids"))
               .groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("_n", "_ids"))).alias("_all"))
               .select(*ROW, F.flatten("_all._ids").alias("token_ids")))
    return short.unionByName(long.drop("token_ids").join(encoded, ROW).drop(*ROW))


def decode(tokens: DataFrame, rank_file: str, ids_col: str = "token_ids",
           bytes_col: str = "decoded") -> DataFrame:
    """Add the concatenated bytes of the token ids; null ids give no bytes."""
    def to_bytes(ids: pa.Array) -> pa.Array:
        bpe = encoding(rank_file)
        return pa.array([bpe.decode_bytes(x or []) for x in ids.to_pylist()], pa.binary())

    return tokens.withColumn(bytes_col, F.arrow_udf(to_bytes, "binary")(ids_col))
