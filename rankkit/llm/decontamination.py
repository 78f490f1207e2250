"""Find benchmark questions in documents, also with their details changed.

Numbers, names and units are replaced by typed placeholders, which leaves the
template of a text. Windows of template words are joined by hash, and a match
counts only if the details were swapped consistently: wherever the question
says one thing, the document says one thing.

A capital letter shows a name only inside a sentence, and a lower-cased copy
shows none. So every text has several forms, which differ in the words that
count as names, and is compared in each.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.llm.hashing import mix, word_hashes, word_spans
from rankkit.llm.tables import ROW, row_key

UNITS = ("mm|cm|m|km|inches|inch|feet|foot|yards|yard|miles|mile|mg|g|kg|ounces|ounce|pounds|pound|tons|ton"
         "|ml|l|liters|liter|litres|litre|gallons|gallon|seconds|second|minutes|minute|hours|hour"
         "|days|day|weeks|week|months|month|years|year|dollars|dollar|euros|euro|cents|cent|percent|%")
#: A number, and a unit after it.
_AMOUNT = re.compile(r"(?P<number>\d+(?:[.,:/]\d+)*)(?:\x20?(?P<unit>" + UNITS + r")(?![^\W_]))?")
_QUOTES = re.compile(b"\xe2\x80[\x98-\x9f]")
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
# Control characters keep placeholders apart from words.
_MARKS = {"number": b" \x01 ", "unit": b" \x02 "}
_AMOUNT_HASHES = np.concatenate([word_hashes(mark)[0] for mark in _MARKS.values()])
_NAME_HASH = word_hashes(b"\x03")[0][0]
#: Hashes of benchmark windows reach every task as a table of this many bits,
#: 2 MB whatever the size of the benchmark.
FILTER_BITS = 24
SALTS = 16
_STEP = 0xD6E8FEB86659FD93


def _names(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the words at ``starts`` are capitalized inside a sentence, and
    which are capitalized anywhere."""
    around = np.frombuffer(b"\n\n\n" + data + b"\n\n", np.uint8)
    third, second, before, first, then = (around[starts + i] for i in range(5))
    capital = (first >= 65) & (first <= 90) & ((then >= 97) & (then <= 122) | (then >= 128))
    # Accented capitals of two bytes.
    capital |= (first == 0xC3) & (then < 0x9F)
    lower = (second >= 97) & (second <= 122) | (second == ord(",")) | (second == ord(";"))
    after_unit = (second == 32) & (third == 2)
    return capital & (before == 32) & (lower | after_unit), capital


class Template:
    """The words of a text with placeholders for its numbers and units. Each form is
    a row of ``words`` (hashes) and ``marked`` (which are placeholders). Names are
    the words capitalized inside a sentence, all capitalized words, or none. The
    last form has no placeholders at all."""

    def __init__(self, text: str):
        self._amounts: list[str] = []
        text = text.replace("\x01", " ").replace("\x02", " ")
        parts, end = [], 0
        for m in _AMOUNT.finditer(text):
            parts.append(text[end:m.start()].encode())
            for kind, value in m.groupdict().items():
                if value:
                    parts.append(_MARKS[kind])
                    self._amounts.append(value.lower())
            end = m.end()
        parts.append(text[end:].encode())
        data = _QUOTES.sub(b"   ", b"".join(parts))
        self._data = data.translate(_PUNCTUATION)
        words = word_hashes(self._data)[0]
        self._starts, self._ends = word_spans(self._data)
        self._is_amount = np.isin(words, _AMOUNT_HASHES)
        self._before = np.cumsum(self._is_amount) - self._is_amount
        inside, capital = _names(data, self._starts)
        exact = words.copy()
        exact[self._is_amount] = word_hashes(" ".join(self._amounts).encode())[0]
        self.words = np.stack([np.where(inside, _NAME_HASH, words), np.where(capital, _NAME_HASH, words), words, exact])
        none = np.zeros(len(words), bool)
        self.marked = np.stack([inside | self._is_amount, capital | self._is_amount, self._is_amount, none])

    def details(self, form: int, start: int, stop: int) -> list[str]:
        """What the placeholders among these words of a form stand for."""
        return [self._amounts[self._before[i]] if self._is_amount[i]
                else self._data[self._starts[i]:self._ends[i]].decode().lower()
                for i in (start + np.flatnonzero(self.marked[form, start:stop])).tolist()]


def windows(words: np.ndarray, marked: np.ndarray, size: int, least: int) -> np.ndarray:
    """Hash of every run of ``size`` words, one row per form. Runs that have
    placeholders and fewer than ``least`` other words say little and are 0."""
    if words.shape[1] < size:
        return np.zeros((len(words), 0), np.uint64)
    # Doubles the runs, and adds a word where the binary size has a 1.
    h, done = words, 1
    for bit in f"{size:b}"[1:]:
        h = h[:, :-done] * np.uint64(pow(_STEP, done, 2**64)) + h[:, done:]
        done *= 2
        if bit == "1":
            h = h[:, :-1] * np.uint64(_STEP) + words[:, done:]
            done += 1
    before = np.zeros((len(words), words.shape[1] + 1), np.int32)
    np.cumsum(marked, axis=1, out=before[:, 1:])
    marks = before[:, size:] - before[:, :-size]
    h = mix(h + np.arange(len(words), dtype=np.uint64)[:, None])
    h[(marks > 0) & (marks > size - least)] = 0
    return h


_WINDOWS = "array<struct<hash long, form int, size int, at int, slots array<string>>>"


def _template_windows(window: int, sizes: list[int] | None = None, packed: np.ndarray | None = None):
    """The windows of a text that have one of the ``sizes`` and are in the filter
    ``packed``; without them all of ``window`` words, or the whole shorter text."""
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("form", pa.int32()), ("size", pa.int32()), ("at", pa.int32()),
                               ("slots", pa.list_(pa.string()))]))

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            template, found = Template(text or ""), []
            n = template.words.shape[1]
            for size in sizes or [min(window, n)] * (n > 0):
                hashes = windows(template.words, template.marked, size, window - window // 2)
                wanted = hashes != 0
                if packed is not None:
                    place = hashes >> np.uint64(64 - FILTER_BITS)
                    wanted &= (packed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                form, at = np.nonzero(wanted)
                found += [{"hash": h, "form": f, "size": size, "at": i, "slots": template.details(f, i, i + size)}
                          for h, f, i in zip(hashes[form, at].view(np.int64).tolist(), form.tolist(), at.tolist())]
            out.append(found)
        return pa.array(out, kind)

    return F.arrow_udf(find, _WINDOWS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
               item_col: str = "item_id", window: int = 8, min_percent: int = 50) -> DataFrame:
    """One row per document and benchmark item found in it: the document's id
    and hash key, the item's id, and ``percent`` of the item's windows found.

    An item is found if at least ``min_percent`` of its windows of ``window``
    template words occur in the document, in the item's order and with its
    details swapped consistently, in one form of both at least. An item of fewer
    words has one window, all of it, so a very short one is found in every
    document that says the same. Items without words are never found. A repeated document row gives one
    row. Benchmark rows with the same id count as one item; rows without an id
    are left out.
    """
    items = (benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("_item"), F.explode(
        _template_windows(window)(text_col)).alias("_w"))
        .select("_item", "_w.hash", "_w.form", "_w.size", F.col("_w.at").alias("_at"), F.col("_w.slots").alias("_theirs")))
    # Bounded by the number of filter bits.
    places = items.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).cast("int").alias("p"),
                          "size").distinct().toArrow()
    sizes = places["size"].unique().to_pylist()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[places["p"].to_numpy()] = True
    packed = np.packbits(bits, bitorder="little")
    found = (docs.select(F.col(id_col).alias("_id"), *row_key(id_col, text_col),
                         F.explode(_template_windows(window, sizes, packed)(text_col)).alias("_w"))
             .select("_id", *ROW, "_w.*")
             .withColumn("_salt", F.pmod("_row_a", F.lit(SALTS)).cast("int")))
    salted = items.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # Windows at one distance from the item's belong to one occurrence.
    occurrences = (found.join(salted, ["hash", "form", "size", "_salt"])
                   .groupBy("_id", *ROW, "_item", "form", (F.col("at") - F.col("_at")).alias("_shift"))
                   .agg(F.collect_set("_at").alias("_found"), F.array_distinct(F.flatten(F.collect_set(
                       F.arrays_zip(F.col("_theirs").alias("theirs"), F.col("slots").alias("ours")))))
                       .alias("_swaps"))
                   .where(F.size("_swaps") == F.size(F.array_distinct(F.col("_swaps.theirs")))))
    total = items.groupBy("_item", "form").agg(F.count_distinct("_at").alias("_all"))
    return (occurrences.groupBy("_id", *ROW, "_item", "form")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("_found")))).alias("_n"))
            .join(total, ["_item", "form"])
            .groupBy("_id", *ROW, "_item")
            .agg(F.max(F.floor(100 * F.col("_n") / F.col("_all")).cast("int")).alias("percent"))
            .where(F.col("percent") >= min_percent)
            .select(F.col("_id").alias(id_col), *ROW, F.col("_item").alias(item_col), "percent"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
               **options) -> DataFrame:
    """The documents in which no benchmark item is found; see find_leaks."""
    leaks = find_leaks(docs, benchmark, text_col, id_col, **options).select(*ROW).distinct()
    return (docs.select("*", *row_key(id_col, text_col)).join(leaks, ROW, "left_anti").drop(*ROW))
