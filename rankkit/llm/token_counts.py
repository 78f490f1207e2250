"""Count tokens of document texts under a byte-level BPE vocabulary, without
building the tokens themselves."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.llm.pretokens import PretokenEncoder

#: Bytes from which on a pre-token is counted on its own.
LONG_WORD = 1000

_NONE = np.iinfo(np.int64).max


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in such vocabulary files:
    printable Latin-1 characters for themselves, U+0100 on for the others."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTable:
    """The merge rules of a vocabulary, looked up for whole arrays at once."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.size = max(vocab.values()) + 1
        self.of_byte = np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.of_byte[byte] = vocab[symbol]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.key = np.append(keys[self.rank], _NONE)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.added = {t["content"] for t in spec.get("added_tokens", [])}
        self.pretokens = PretokenEncoder(self.count_pretokens, self.added)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each symbol pair, the largest integer where no rule joins it."""
        keys = left * self.size + right
        at = np.searchsorted(self.key, keys)
        return np.where(self.key[at] == keys, np.append(self.rank, 0)[at], _NONE)

    @cached_property
    def rules(self) -> dict[int, int]:
        """Rank of each symbol pair that is joined, by ``left * size + right``."""
        return dict(zip(self.key[:-1].tolist(), self.rank.tolist()))

    def count_long(self, word: bytes) -> int:
        """Tokens of one very long pre-token. It would take a round for every merge
        rule in it, so its pairs wait in a queue instead, the lowest rank first."""
        symbols = self.of_byte[np.frombuffer(word, np.uint8)]
        rank = self.ranks(symbols[:-1], symbols[1:])
        at = np.flatnonzero(rank != _NONE)
        queue = ((rank[at] << 32) | at).tolist()
        heapify(queue)
        symbols, rules, size = symbols.tolist(), self.rules, self.size
        end, left = len(symbols), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            # Either symbol may have been merged since the pair was queued.
            if symbols[i] < 0 or j == end or rules.get(symbols[i] * size + symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = int(self.merged[rank]), -1
            after[i], left = after[j], left - 1
            if after[i] != end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b != end and (new := rules.get(symbols[a] * size + symbols[b])) is not None:
                    heappush(queue, (new << 32) | a)
        return left

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token. All sequences lie in one ragged array; each
        round merges, in every sequence at once, its pair of lowest rank."""
        long = [i for i, word in enumerate(words) if len(word) > LONG_WORD]
        if long:
            words = words.copy()
            counts = [self.count_long(words[i]) for i in long]
            for i in long:
                words[i] = b""
            total = self.count(words)
            total[long] = counts
            return total
        lengths = np.array([len(w) for w in words], np.int64)
        total = np.zeros(len(words), np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        while len(symbols):
            rank = np.full(len(symbols), _NONE)
            inside = np.flatnonzero(word[:-1] == word[1:])
            rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            done = best == _NONE
            total += np.bincount(word[done], minlength=len(words))
            merge = (rank == best) & ~done
            # In a run such as "aaa" the pairs overlap: take every second one.
            run = np.arange(len(merge))
            run -= np.maximum.accumulate(np.where(merge, -1, run))
            merge &= run % 2 == 1
            symbols[merge] = self.merged[rank[merge]]
            keep = ~done
            keep[np.flatnonzero(merge) + 1] = False
            symbols, word = symbols[keep], word[keep]
        return total

    def count_pretokens(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token; an added token's string is one."""
        counts = self.count([word.encode() for word in words])
        return [1 if word in self.added else n for word, n in zip(words, counts.tolist())]


@lru_cache(maxsize=4)
def merge_table(vocabulary_file: str) -> MergeTable:
    return MergeTable(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str, text_col: str = "text",
                 max_tokens: int = 1024) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    ``vocabulary_file`` is a tokenizer JSON file with a byte-level BPE model and
    must exist on every executor. The whole text counts, without begin or end
    tokens; null texts count as empty and have no tokens.
    """
    def count(texts: pa.Array) -> pa.Array:
        known = merge_table(vocabulary_file).pretokens
        return pa.array(map(sum, known.encodings(texts.to_pylist())), pa.int64())

    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
        "n_tokens": F.arrow_udf(count, "long")(text_col),
    }).withColumn("over_limit", F.col("n_tokens") > max_tokens)
