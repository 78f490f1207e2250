"""Exact Jaccard join of documents on word shingles, by partitioning the
universe of shingles.

Two sets of sizes x and y with similarity of at least t differ in at most
H = (x + y)(1 - t)/(1 + t) shingles. Hash the shingles into segments: if a set
has more than H segments that hold something, one of them must be the same in
both sets, so sets that agree in no segment need not be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankkit.llm.components import connected_components
from rankkit.llm.hashing import mix, shingles, sorted_distinct, word_hashes
from rankkit.llm.tables import ROW, row_key, stored, utf8
from rankkit.operators.broadcast import broadcast_if_small

#: Low bits of a signature: which segmentation of which size band it is from.
_TAGS = np.uint64(7)
#: Members up to which the sets of a bucket are compared as they are.
_FEW = 5
#: Set ids that a task remembers, to index copies of one set once.
_SEEN = 1_000_000


def spare(band: int) -> int:
    """Segments that a set indexes beyond what the bound asks for, so that it
    can leave out as many of its most crowded ones."""
    return max(min(2 ** band // 2, 32), 2 ** band // 16)


def _tagged(values: np.ndarray, band: int, kind: int) -> np.ndarray:
    salted = mix(values + np.uint64((band * 4 + kind + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
    return (salted & ~_TAGS) | np.uint64((band & 1) * 3 + kind)


def _band_signatures(sets: np.ndarray, band: int, bound: int) -> Iterator[np.ndarray]:
    need = bound + 1 + spare(band)
    count = 2 ** band + 96
    segment = ((sets >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(segment, prepend=np.uint64(count)))
    tokens = mix(sets)
    content = np.add.reduceat(tokens, first)
    place = segment[first] << np.uint64(40)
    yield _tagged(content[:need] ^ place[:need], band, 0)
    if len(first) >= need:
        return
    # Too many shingles share segments. Also index each segment less any one
    # shingle: such a segment still matches after one difference.
    sizes = np.diff(np.append(first, len(sets)))
    shared = np.repeat(sizes > 1, sizes)
    less_one = (np.repeat(content, sizes) - tokens)[shared] ^ np.repeat(place, sizes)[shared]
    yield _tagged(np.concatenate([content ^ place, less_one]), band, 1)
    if np.minimum(sizes, 2).sum() < need + spare(band):
        yield _tagged(tokens[:need], band, 2)


def signatures(sets: np.ndarray, percent: int = 75) -> np.ndarray:
    """Signatures of a sorted shingle set. Sets that are similar enough share
    one, even if each leaves out the ``spare`` most crowded of every tag.

    Sizes fall into bands that double. A set is indexed in its own band, and in
    the band below if similar sets may lie there.
    """
    size = len(sets)
    if not size:
        return sets
    band = size.bit_length() - 1
    largest = size * 100 // percent
    out = [*_band_signatures(sets, band, (size + largest) * (100 - percent) // (100 + percent))]
    below = 2 ** band - 1
    if size * percent <= below * 100:
        out += _band_signatures(sets, band - 1, (size + below) * (100 - percent) // (100 + percent))
    return sorted_distinct(np.concatenate(out))


def set_id(sets: np.ndarray) -> int:
    """A 64-bit id of a shingle set, the same for every copy."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(sets + np.uint64(1)))
                             + np.uint64(len(sets))]))[0].view(np.int64))


def _describe(texts: pa.Array) -> pa.Array:
    sets = [shingles(word_hashes(text)[0]) for text in utf8(texts)]
    return pa.StructArray.from_arrays(
        [pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
         pa.array([len(s) for s in sets], pa.int64())], ["node", "n_shingles"])


def _index(percent: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                nodes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for text in utf8(batch.column(0)[start:start + 256]):
                    sets = shingles(word_hashes(text)[0])
                    node = set_id(sets) if len(sets) else None
                    if node is None or node in seen:
                        continue
                    if len(seen) < _SEEN:
                        seen.add(node)
                    found.append(signatures(sets, percent))
                    nodes.append(np.full(len(found[-1]), node))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(nodes))],
                    ["sig", "node"])

    return index


def _packed_sets(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(word_hashes(text)[0]).tobytes() for text in utf8(texts)], pa.binary())


def _similar(percent: int):
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left.to_pylist(), right.to_pylist()):
            both = np.sort(np.frombuffer(a + b, np.uint64))
            common = np.count_nonzero(both[1:] == both[:-1])
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean")


def _verified(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("_set").alias("_left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("_set").alias("_right")), "b")
            .where(_similar(percent)("_left", "_right")).select("a", "b"))


def _shared_signatures(docs: DataFrame, sizes: DataFrame, text_col: str, percent: int) -> DataFrame:
    """Buckets of sets that share a signature, less each set's most crowded
    ones, and how many ``members`` each bucket has."""
    bucket = Window.partitionBy("sig")
    rows = (docs.select(text_col).mapInArrow(_index(percent), "sig long, node long")
            .withColumns({"_low": F.min("node").over(bucket), "_high": F.max("node").over(bucket)})
            .where("_low <> _high").select("sig", "node").distinct()
            .withColumn("_crowd", F.count("*").over(bucket)))
    tag, own_band = F.col("sig").bitwiseAND(F.lit(7)), F.floor(F.log2("n_shingles"))
    # A set's signatures are from its own band or the one below.
    band = own_band - (own_band % 2 != F.floor(tag / 3)).cast("int")
    spares = F.element_at(F.array(*(F.lit(spare(b)) for b in range(40))), (band + 1).cast("int"))
    crowded = Window.partitionBy("node", tag).orderBy(F.desc("_crowd"), "sig")
    kept = (rows.join(sizes, "node").withColumn("_rank", F.row_number().over(crowded))
            .where(F.col("_rank") > spares))
    return (kept.withColumns({"members": F.count("*").over(bucket),
                              "_same": F.bit_xor(F.xxhash64("node")).over(bucket)})
            # Buckets with the same few members are one.
            .withColumn("sig", F.when(F.col("members") <= _FEW, F.col("_same")).otherwise(F.col("sig")))
            .where("members > 1").select("sig", "node", "n_shingles", "members").distinct())


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            nodes, packed = (column[start:start + 64] for column in batch.columns)
            sets = [np.frombuffer(data, np.int64) for data in packed.to_pylist()]
            sizes = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets)), pa.array(np.repeat(nodes.to_numpy(), sizes)),
                 pa.array(np.repeat(sizes, sizes))], ["sig", "node", "n_shingles"])


def _divided(sets: DataFrame, percent: int) -> DataFrame:
    """Index sets by single shingles, rarest first, as far as needed.

    Linked sets have their rarest common shingle among the rows of both. All
    they share comes at or after it, which bounds the size of a partner
    (``most``): a set with many shingles of its own fits few or none.
    """
    rows = sets.mapInArrow(_single_shingles, "sig long, node long, n_shingles long")
    crowd = rows.groupBy("sig").agg(F.count("*").alias("_crowd")).where("_crowd > 1")
    commonest = Window.partitionBy("node").orderBy(F.desc("_crowd"), F.desc("sig"))
    return (rows.join(crowd, "sig")
            .withColumns({"_left": F.row_number().over(commonest),
                          "weight": F.sum("_crowd").over(Window.partitionBy("node")) / F.col("n_shingles")})
            .where(F.col("_left") * 100 >= F.col("n_shingles") * percent)
            .withColumn("most", F.floor(F.col("_left") * (100 + percent) / percent) - F.col("n_shingles"))
            .select("sig", "node", "n_shingles", "most", "weight"))


def _open(rows: DataFrame) -> DataFrame:
    """Rows that may still link sets of different components. Of two sets that
    fit each other, one at least may have a partner of its own size."""
    bucket = Window.partitionBy("sig")
    smallest = F.min(F.when(F.col("most") >= F.col("n_shingles"), F.col("n_shingles"))).over(bucket)
    return (rows.withColumn("_smallest", smallest).where("most >= _smallest").drop("_smallest")
            .withColumns({"_low": F.min("root").over(bucket), "_high": F.max("root").over(bucket)})
            .where("_low <> _high").drop("_low", "_high"))


def _links(spark: SparkSession, rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, root) of the sets that meet in a bucket (``sig``).

    The sets that share most with others lead: the original of a group of near
    copies shares more with each copy than the copies share among themselves.
    """
    links, roots, leaders = None, None, 1
    order = Window.partitionBy("sig").orderBy(F.desc("weight"), "node")
    columns = ["sig", "node", "n_shingles", "most", "weight"]
    rows = stored(spark, _open(rows.withColumn("root", F.col("node"))), "open-buckets")
    while True:
        # Leaders are compared with the rest of their bucket, then leave it.
        ranked = rows.withColumn("_n", F.row_number().over(order))
        lead = ranked.where(F.col("_n") <= leaders)
        pairs = (lead.alias("l").join(ranked.alias("r"), "sig")
                 .where("l._n < r._n and l.root <> r.root")
                 .where("l.n_shingles <= r.most and r.n_shingles <= l.most")
                 .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
                 .distinct())
        found = stored(spark, _verified(sets, pairs, percent), "similar-sets")
        links = found if links is None else links.union(found)
        if roots is None or not found.isEmpty():
            roots = connected_components(spark, links)
        rows = stored(spark, _open(
            ranked.where(F.col("_n") > leaders).select(*columns)
            .join(roots.select("node", F.col("root").alias("_new")), "node", "left")
            .select(*columns, F.coalesce("_new", "node").alias("root"))), "open-buckets")
        if rows.isEmpty():
            return roots
        leaders *= 4


def near_duplicates(spark: SparkSession, docs: DataFrame, text_col: str = "text",
                    id_col: str = "doc_id", percent: int = 75) -> DataFrame:
    """Per row of ``docs`` its id, ``n_shingles`` and ``component_id``; also its
    hash key and ``component_key``, which is never null and differs between
    components that share an id.

    A document's set holds its distinct five-word shingles (A-Z in lower case;
    the whole text if it has fewer words). Documents whose sets have a Jaccard
    similarity of ``percent`` or more are linked, and ``component_id`` is the
    smallest id reachable by links. A document without words links with
    nothing. Documents with equal sets are handled as one, so a large group of
    copies costs no more than its first. A null id is never a component's
    smallest unless all are null. Every link counts: none is capped or sampled.

    Few sets that share a segment are compared as they are. Where many do, the
    segments of these sets are divided down to single shingles, the rarest of
    which tell sets apart that share only a passage. Sets are first compared with
    one leader of each bucket, which settles groups of near copies in linear
    time; only sets of different components then meet more leaders, until none
    are left.
    """
    describe = F.arrow_udf(_describe, "struct<node long, n_shingles long>")
    sets = stored(spark, docs.select(F.col(id_col).alias("_id"), *row_key(id_col, text_col),
                                     describe(text_col).alias("_d")).select("_id", *ROW, "_d.*"),
                  "shingle-sets")
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("_id").alias("_least"), F.min(F.struct(*ROW)).alias("_row"),
        F.first("n_shingles").alias("n_shingles"))
    rows = stored(spark, _shared_signatures(docs, nodes.select("node", "n_shingles"), text_col, percent),
                  "shared-segments")
    wanted = stored(spark, nodes.join(rows.select("node").distinct(), "node").select("node", "_row.*"),
                    "compared-ids")
    compared = stored(spark, docs.select(*row_key(id_col, text_col), F.col(text_col).alias("_text"))
                      .join(broadcast_if_small(wanted), ROW).dropDuplicates(["node"])
                      .select("node", F.arrow_udf(_packed_sets, "binary")("_text").alias("_set")),
                      "compared-sets")
    few = rows.where(F.col("members") <= _FEW).select(
        "sig", "node", "n_shingles", F.floor(F.col("n_shingles") * 100 / percent).alias("most"),
        F.lit(0.0).alias("weight"))
    crowded = rows.where(F.col("members") > _FEW).select("node").distinct()
    divided = _divided(compared.join(crowded, "node", "left_semi"), percent)
    roots = _links(spark, few.union(divided), compared, percent)
    # A linked component takes its smallest document id, whatever its root.
    member = nodes.select("node", "_least").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    least = member.groupBy("root").agg(F.min("_least").alias("component_id"))
    return (sets.join(member.join(least, "root").select("node", "root", "component_id"), "node", "left")
            .select(F.col("_id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "_id").alias("component_id"),
                    *ROW, F.coalesce("root", "_row_a").alias("component_key")))
