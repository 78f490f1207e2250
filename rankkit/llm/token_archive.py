"""Token-id archive: the ids of a whole corpus in compressed blocks.

Blocks are rows of a Parquet folder, in ascending document order. Each holds the
ids of consecutive documents under a grammar of its own: frequent pairs of ids
were replaced by new symbols, again and again. A block has these columns:

part, block      order of the blocks
start            ids of this part before the block
doc_ids          ids of its documents
doc_tokens       how many token ids each document has, end id included
rules            per new symbol the two symbols it stands for
lengths          per new symbol the number of token ids it stands for
symbols          the sequence that remains

The last three hold little-endian unsigned 32-bit integers; the new symbols are
numbered from ``first_symbol`` on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankkit.llm.pretokens import PretokenEncoder

#: Token ids per block, except that a document is never split.
BLOCK_TOKENS = 1_000_000
_ID = np.dtype("<u4")
#: Pairs are counted by hash first: the top bits of their product with this number.
_SPREAD, _SLOT_BITS = np.uint64(0x9E3779B97F4A7C15), 20


def compress(ids: np.ndarray, first_symbol: int, least: int = 24,
             rules_per_round: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """The grammar of ``ids``: its rules (pairs of symbols) and what remains.

    Every round replaces the most frequent pairs that occur ``least`` times or
    more, from left to right, until no pair does.
    """
    rules = [np.zeros((0, 2), _ID)]
    symbols, new = ids.astype(np.uint64), first_symbol
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        # Only pairs whose hash occurs often enough can do so themselves.
        slot = (pairs * _SPREAD >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        ordered = np.sort(pairs[(np.bincount(slot, minlength=1 << _SLOT_BITS) >= least)[slot]])
        first = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] + np.uint64(1)))
        counts = np.diff(np.append(first, len(ordered)))
        frequent = np.flatnonzero(counts >= least)
        if len(frequent) > rules_per_round:
            frequent = np.sort(frequent[np.argpartition(-counts[frequent], rules_per_round)[:rules_per_round]])
        if not len(frequent):
            break
        chosen = ordered[first[frequent]]
        wanted = np.zeros(1 << _SLOT_BITS, bool)
        wanted[(chosen * _SPREAD >> np.uint64(64 - _SLOT_BITS)).view(np.int64)] = True
        where = np.flatnonzero(wanted[slot])
        at = np.searchsorted(chosen, pairs[where])
        at[at == len(chosen)] = 0
        same = chosen[at] == pairs[where]
        where, at = where[same], at[same]
        # Pairs in a row overlap: take every second one.
        run = np.arange(len(where))
        begins = np.diff(where, prepend=-2) != 1
        use = (run - np.maximum.accumulate(np.where(begins, run, 0))) % 2 == 0
        where, at = where[use], at[use]
        symbols[where] = new + at.astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(_ID))
        new += len(chosen)
        symbols = symbols[keep]
    return np.concatenate(rules), symbols.astype(_ID)


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Token ids that each rule's symbol stands for. Rules only use symbols of
    earlier rounds, so the lengths settle after as many passes."""
    lengths = np.zeros(len(rules), np.int64)
    inner = rules.astype(np.int64) - first_symbol
    while True:
        new = np.where(inner < 0, 1, lengths[np.maximum(inner, 0)]).sum(axis=1)
        if (new == lengths).all():
            return new.astype(_ID)
        lengths = new


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The token ids behind a sequence of symbols."""
    while (pairs := symbols >= first_symbol).any():
        at = np.arange(len(symbols)) + np.cumsum(pairs) - pairs
        out = np.empty(len(symbols) + int(pairs.sum()), _ID)
        out[at] = symbols
        both = rules[symbols[pairs] - first_symbol]
        out[at[pairs]], out[at[pairs] + 1] = both[:, 0], both[:, 1]
        symbols = out
    return symbols


def read_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int,
               start: int, stop: int) -> np.ndarray:
    """Token ids ``start`` to ``stop`` of a block, expanding only what holds them."""
    size = np.where(symbols >= first_symbol, lengths[np.maximum(symbols.astype(np.int64) - first_symbol, 0)]
                    if len(lengths) else 1, 1)
    ends = np.cumsum(size)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    return expand(symbols[low:high], rules, first_symbol)[start - before:stop - before]


class _Encoder:
    """Encodes pre-tokens with the tokenizers library, as id bytes."""

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.newline = self._ids("\n")
        self.pretokens = PretokenEncoder(self.encode, [
            token.content for token in self.tokenizer.get_added_tokens_decoder().values()])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, _ID)

    def encode(self, texts: list[str]) -> list[bytes]:
        """One call per few hundred: a line break ends a pre-token, so those
        without white space at an end are joined by it and told apart by its id."""
        out = [b""] * len(texts)
        plain = [i for i, t in enumerate(texts) if t and not t[t[0] == " ":][:1].isspace() and "\n" not in t
                 and t != " " and not t[-1].isspace()]
        for start in range(0, len(plain), 512):
            group = plain[start:start + 512]
            ids = self._ids("\n".join(texts[i] for i in group))
            parts = np.flatnonzero(ids == self.newline[0])
            if len(self.newline) != 1 or len(parts) != len(group) - 1:
                raise ValueError("the vocabulary does not keep line breaks apart")
            data, ends = ids.tobytes(), [*(4 * parts).tolist(), 4 * len(ids)]
            begin = 0
            for i, end in zip(group, ends):
                out[i] = data[begin:end]
                begin = end + 4
        for i in set(range(len(texts))) - set(plain):
            out[i] = self._ids(texts[i]).tobytes()
        return out


@lru_cache(maxsize=2)
def encoder(vocabulary_file: str) -> _Encoder:
    return _Encoder(vocabulary_file)


def write_archive(docs: DataFrame, path: str, vocabulary_file: str, end_id: int, first_symbol: int = 2 ** 17,
                  text_col: str = "text", id_col: str = "doc_id") -> None:
    """Encode the whole texts and write them to ``path``, a new folder.

    Documents come in ascending order of their id (nulls first, ties by text),
    each followed by ``end_id``; a null or empty text has only that. Token ids
    must lie below ``first_symbol``. ``vocabulary_file`` is a tokenizer JSON
    file that exists on every executor.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = (f"part int, block int, start long, doc_ids array<{id_type}>, doc_tokens array<int>,"
              " rules binary, lengths binary, symbols binary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = encoder(vocabulary_file).pretokens, np.array([end_id], _ID).tobytes()
        part, block, start = TaskContext.get().partitionId(), 0, 0
        ids, data = [], []

        def finished() -> pa.RecordBatch:
            nonlocal block, start
            tokens = np.frombuffer(b"".join(data), _ID)
            rules, symbols = compress(tokens, first_symbol)
            row = {"part": part, "block": block, "start": start, "doc_ids": list(ids),
                   "doc_tokens": [len(d) // 4 for d in data], "rules": rules.tobytes(),
                   "lengths": expansion_lengths(rules, first_symbol).tobytes(), "symbols": symbols.tobytes()}
            block, start = block + 1, start + len(tokens)
            ids.clear()
            data.clear()
            return pa.RecordBatch.from_pylist([row], block_schema)

        size = 0
        for batch in batches:
            block_schema = pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                ("doc_ids", pa.list_(batch.schema.field(0).type)), ("doc_tokens", pa.list_(pa.int32())),
                ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
            encodings = known.encodings(batch.column(1).to_pylist())
            for key, found in zip(batch.column(0).to_pylist(), encodings):
                ids.append(key)
                data.append(b"".join(found) + end)
                size += len(data[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield finished()
                    size = 0
        if ids:
            yield finished()

    order = [F.col(id_col), F.xxhash64(text_col)]
    (docs.select(id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, schema).write.parquet(path))


def read_archive(spark: SparkSession, path: str, first_symbol: int = 2 ** 17,
                 id_col: str = "doc_id") -> DataFrame:
    """The documents of an archive: id, ``start`` (token ids of all documents
    before it), ``n_tokens``, and ``token_ids`` as little-endian 32-bit integers."""
    archive = spark.read.parquet(path)
    # One row per part that was written, however large the corpus.
    totals = archive.groupBy("part").agg(F.sum(F.aggregate(
        "doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_n"))
    before = totals.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))

    def documents(starts: pa.Array, tokens: pa.Array, rules: pa.Array, symbols: pa.Array) -> pa.Array:
        out = []
        for start, sizes, rule, rest in zip(starts.to_pylist(), tokens.to_pylist(), rules.to_pylist(),
                                            symbols.to_pylist()):
            data = expand(np.frombuffer(rest, _ID), np.frombuffer(rule, _ID).reshape(-1, 2), first_symbol).tobytes()
            ends = np.cumsum([0, *sizes]).tolist()
            out.append([{"start": start + a, "token_ids": data[4 * a:4 * b]} for a, b in zip(ends, ends[1:])])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("token_ids", pa.binary())])))

    decoded = F.arrow_udf(documents, "array<struct<start long, token_ids binary>>")(
        "start", "doc_tokens", "rules", "symbols")
    return (archive.select("part", F.explode(F.arrays_zip(
        F.col("doc_ids").alias("id"), F.col("doc_tokens").alias("n"), decoded.alias("d"))).alias("_doc"))
        .join(F.broadcast(before), "part")
        .select(F.col("_doc.id").alias(id_col), (F.col("_doc.d.start") + F.col("_before")).alias("start"),
                F.col("_doc.n").cast("long").alias("n_tokens"), F.col("_doc.d.token_ids").alias("token_ids")))
