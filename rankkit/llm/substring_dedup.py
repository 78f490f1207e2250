"""Remove every long byte string that occurs more than once in a corpus.

Texts are cut into reads around anchors: of the short byte strings inside each
window of the wanted length, the one with the smallest hash. Equal windows have
equal anchors, so only reads with the same anchor are compared. They are sorted
column by column: each round puts one more symbol before every read, which
updates the order of their suffixes and the prefixes that neighbours share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.llm.hashing import mix, polynomial_sums, span_hashes
from rankkit.llm.tables import ROW, row_key, stored, utf8
from rankkit.operators.broadcast import broadcast_if_small

#: Bytes of an anchor.
ANCHOR = 32
#: Window starts handled at once; positions must fit in 24 bits.
SLICE = 1 << 22
#: Reads with one anchor that are compared in one group.
GROUP = 5_000

_RUN = [("key", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("lead", pa.int32()),
        ("span", pa.int32())]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(data: bytes, length: int) -> np.ndarray:
    """The windows of ``length`` bytes in ``data``, grouped into runs with the
    same anchor. Rows: hash of the anchor, hash of all bytes that the run
    covers, first window start, its distance to the anchor, last less first."""
    parts = [np.zeros((5, 0), np.int64)]
    for low in range(0, len(data) - length + 1, SLICE):
        part = data[low:low + SLICE + length - 1]
        sums = polynomial_sums(part)
        grams = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(sums, grams, grams + ANCHOR)
        # The position in the low bits gives ties to the leftmost.
        best = sliding_minimum((hashes & ~np.uint64(0xFFFFFF)) | grams.astype(np.uint64), length - ANCHOR + 1)
        anchor = (best & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        lead = anchor[first] - first
        content = span_hashes(sums, first, last + length)
        digest = mix(content + (lead * 1024 + last - first).astype(np.uint64))
        parts.append(np.stack([hashes[anchor[first]].view(np.int64), digest.view(np.int64),
                               first + low, lead, last - first]))
    return np.concatenate(parts, axis=1)


def repeated_starts(reads: list[bytes], leads: np.ndarray, spans: np.ndarray, length: int) -> np.ndarray:
    """Which windows of each read occur in another read at the same distance
    from the anchor. Row r, column i: the window that starts at byte i of read r.

    Reads are aligned at their anchors. From the last column to the first, each
    read gets its next symbol in front; a stable sort by that symbol alone keeps
    all suffixes ordered, and two neighbours with the same symbol share one more
    than the least that the suffixes between them shared before.
    """
    before = length - ANCHOR
    symbols = np.zeros((before + length, len(reads)), np.uint16)
    for i, (read, lead) in enumerate(zip(reads, leads)):
        symbols[before - lead:before - lead + len(read), i] = np.frombuffer(read, np.uint8)
        symbols[before - lead:before - lead + len(read), i] += 1
    out = np.zeros((len(reads), before + 1), bool)
    order = np.arange(len(reads))
    shared = np.zeros(len(reads) + 1, np.int32)
    for column in range(len(symbols) - 1, -1, -1):
        symbol = symbols[column][order]
        moved = np.argsort(symbol, kind="stable")
        symbol, order = symbol[moved], order[moved]
        same = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] > 0))
        update = np.zeros_like(shared)
        if len(same):
            between = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
            update[same + 1] = 1 + np.minimum.reduceat(shared, between)[::2]
        shared = update
        if column <= before:
            hit = shared >= length
            found = order[hit[:-1] | hit[1:]]
            out[found, column - before + leads[found]] = True
    return out


def _intervals(flags: np.ndarray, start: int, length: int) -> list[dict]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return [{"low": start + a, "high": start + b - 1 + length} for a, b in edges.reshape(-1, 2).tolist()]


_COVER = "array<struct<low int, high int>>"


def _merged(spans: list[dict]) -> list[list[int]]:
    out: list[list[int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return out


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, text_col: str = "text",
                          id_col: str = "doc_id", length: int = 400) -> DataFrame:
    """Add ``kept`` (the bytes that remain), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed stretches).

    A byte goes if a string of ``length`` bytes that covers it also starts
    elsewhere, in the same text or another one; both places lose it. Strings do
    not cross documents and are judged on the input. A repeated row is another
    document. Null texts count as empty; texts under ``length`` bytes stay.

    Runs of windows that are equal as a whole, as in copies, are settled by
    counting their hashes. Only runs that share an anchor but differ are read
    and compared; groups over a fixed size are split, and what their parts leave
    unmatched is matched by hash across parts.
    """
    def find(texts: pa.Array) -> pa.Array:
        found = [runs(text, length) for text in utf8(texts)]
        ends = np.cumsum([0, *(x.shape[1] for x in found)], dtype=np.int32)
        flat = np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1)
        columns = [pa.array(values.astype(kind.to_pandas_dtype())) for values, (_, kind) in zip(flat, _RUN)]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, [n for n, _ in _RUN]))

    keyed = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("_text"))
    found = stored(spark, keyed.select(*ROW, F.explode(F.arrow_udf(
        find, "array<struct<key long, digest long, start int, lead int, span int>>")("_text")).alias("_r"))
        .select(*ROW, "_r.*"), "byte-runs")
    kinds = found.groupBy("key", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct(*ROW, "start", "lead", "span")).alias("one"))
    kinds = stored(spark, kinds.join(kinds.groupBy("key").agg(
        F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1"), "key"), "shared-runs")
    whole = (found.join(kinds.where("n > 1").select("key", "digest"), ["key", "digest"])
             .select(*ROW, F.col("start").alias("low"), (F.col("start") + F.col("span") + length).alias("high")))

    # One read of every kind, where an anchor has several.
    wanted = stored(spark, kinds.where("kinds > 1").groupBy("one._row_a", "one._row_b").agg(F.collect_list(
        F.struct("key", "kinds", "n", "one.start", "one.lead", "one.span")).alias("_reads")), "open-runs")
    data = F.encode(F.col("_text"), "utf-8")
    reads = (keyed.join(broadcast_if_small(wanted, 100_000), ROW)
             .select(*ROW, F.explode(F.transform("_reads", lambda r: F.struct(
                 r["key"].alias("key"), r["kinds"].alias("kinds"), (r["n"] > 1).alias("settled"),
                 r["start"].alias("start"), r["lead"].alias("lead"), r["span"].alias("span"),
                 F.substring(data, r["start"] + 1, r["span"] + length).alias("bytes")))).alias("_r"))
             .withColumn("_part", F.pmod(F.xxhash64(*ROW, "_r.start"), F.ceil(F.col("_r.kinds") / GROUP)))
             .groupBy("_r.key", "_part").agg(F.collect_set(F.struct(*ROW, "_r.*")).alias("_group")))

    def compare(groups: pa.Array) -> pa.Array:
        """Covered stretches of every read; of split groups also the hashes of
        all windows, as another part may hold a match. ``at`` is -1 for those
        that are already covered."""
        rows = groups.flatten()
        values = {name: rows.field(name).to_pylist() for name in ("bytes", "settled", "start", "kinds")}
        leads, spans = (np.asarray(rows.field(name)).astype(np.int64) for name in ("lead", "span"))
        out = []
        ends = np.concatenate([[0], np.cumsum([len(g) for g in groups])]).astype(np.int32)
        # Whole groups at a time, as many as fit a bounded matrix.
        low = 0
        while low < len(rows):
            high = int(ends[max(np.searchsorted(ends, low + 2 * GROUP, "right") - 1,
                                np.searchsorted(ends, low, "right"))])
            hits = repeated_starts(values["bytes"][low:high], leads[low:high], spans[low:high], length)
            for i in range(low, high):
                flags = hits[i - low, :spans[i] + 1]
                open_windows = []
                if values["kinds"][i] > GROUP:
                    at = np.arange(len(flags)) if values["settled"][i] else np.flatnonzero(~flags)
                    hashes = span_hashes(polynomial_sums(values["bytes"][i]), at, at + length).view(np.int64)
                    open_windows = [{"at": values["start"][i] + a, "hash": h}
                                    for a, h in zip(at.tolist(), hashes.tolist())]
                    if not values["settled"][i]:
                        at = np.flatnonzero(flags)
                        hashes = span_hashes(polynomial_sums(values["bytes"][i]), at, at + length).view(np.int64)
                        open_windows += [{"at": -1, "hash": h} for h in hashes.tolist()]
                out.append({"cover": [] if values["settled"][i]
                            else _intervals(flags, values["start"][i], length), "open": open_windows})
            low = high
        return pa.ListArray.from_arrays(ends, pa.array(out, pa.struct([
            ("cover", pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))),
            ("open", pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64())])))])))

    compared = stored(spark, reads.select(F.explode(F.arrays_zip(
        F.transform("_group", lambda g: F.struct(g["_row_a"].alias("_row_a"), g["_row_b"].alias("_row_b"))).alias("row"),
        F.arrow_udf(compare, f"array<struct<cover {_COVER}, open array<struct<at int, hash long>>>>")(
            "_group").alias("found"))).alias("_x"))
        .select("_x.row.*", "_x.found.*").where("size(cover) + size(open) > 0"), "compared-runs")
    partial = compared.select(*ROW, F.explode("cover").alias("c")).select(*ROW, "c.low", "c.high")
    unmatched = compared.select(*ROW, F.explode("open").alias("w")).select(*ROW, "w.at", "w.hash")
    across = (unmatched.join(unmatched.groupBy("hash").count().where("count > 1").select("hash"), "hash")
              .where("at >= 0").select(*ROW, F.col("at").alias("low"), (F.col("at") + length).alias("high")))
    cover = (whole.union(partial).union(across).groupBy(*ROW)
             .agg(F.collect_set(F.struct("low", "high")).alias("_cover")))

    def cut(texts: pa.Array, covers: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(utf8(texts), covers.to_pylist()):
            gone = _merged(spans or [])
            ends = [0, *(edge for span in gone for edge in span), len(text)]
            out.append({"kept": b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])), "n_bytes": len(text),
                        "n_removed": sum(b - a for a, b in gone), "n_spans": len(gone)})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()),
                                        ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    return (docs.drop(*added).select("*", *row_key(id_col, text_col)).join(cover, ROW, "left")
            .withColumn("_cut", F.arrow_udf(cut, "struct<kept binary, n_bytes long, n_removed long, n_spans long>")(
                text_col, "_cover")).select("*", "_cut.*").drop(*ROW, "_cover", "_cut"))
