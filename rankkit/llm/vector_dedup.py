"""Near-duplicate vectors through an index of pivot permutations.

A few hundred reference vectors, the pivots, are ordered by similarity to each
vector. Vectors that are nearly parallel have mostly the same nearest pivots,
so only vectors that share at least two of their nearest are compared.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.llm.components import connected_components
from rankkit.llm.tables import stored

#: Vectors that one comparison block holds.
BLOCK = 2048


def index_size(vectors: int) -> tuple[int, int]:
    """Pivots for a table of so many vectors, and how many of the nearest describe one.

    With ten times the vectors, four times the pivots keep the number of comparisons per
    vector about level. One more of the nearest makes up for the finer division."""
    growth = max(0, math.ceil(math.log10(vectors / 100_000)))
    return 256 * 4 ** growth, 6 + growth


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the unit vectors, none close to another, so that a
    large group of near copies supplies one pivot and not most of them."""
    pivots, found = np.zeros((min(count, len(sample)), sample.shape[1])), 0
    for vector in sample:
        if found == len(pivots):
            break
        if not found or np.max(pivots[:found] @ vector) < 0.6:
            pivots[found] = vector
            found += 1
    return pivots[:found]


def pivot_lists(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """For each unit vector the numbers of the inverted lists it belongs to, one
    for every two of its ``nearest`` pivots."""
    nearest = min(nearest, len(pivots))
    if nearest < 2:
        return np.zeros((len(vectors), 1), np.int32)
    near = np.concatenate([
        np.sort(np.argsort(-(vectors[i:i + BLOCK] @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)
        for i in range(0, len(vectors), BLOCK)])
    return np.stack([near[:, i] * len(pivots) + near[:, j]
                     for i, j in combinations(range(nearest), 2)], axis=1).astype(np.int32)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    # Scaling first keeps very large and very small components in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return unit(np.asarray(vectors.flatten()).reshape(len(vectors), -1)) if len(vectors) else np.zeros((0, 1))


def compare_block(ids: np.ndarray, part: np.ndarray, vectors: np.ndarray, lists: np.ndarray,
                  current: int, pivots: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector in one block, and the smallest id each reaches.

    A pair counts in the first list that both share. If ``part`` holds two
    parts, only pairs between them count, as each part also has its own block.
    """
    links, left, right = np.zeros(len(ids), np.int64), [], []
    # Two vectors share an earlier list if they share another pivot before the
    # second one of this list.
    first, second = divmod(current, pivots)
    near = np.zeros((len(ids), -(-pivots // 64) * 64), bool)
    for pivot in (*(lists // pivots).T, *(lists % pivots).T):
        near[np.arange(len(ids)), pivot] = True
    near[:, first] = False
    near[:, second:] = False
    near = np.packbits(near, axis=1).view(np.uint64)
    across = part.min() != part.max()
    for start in range(0, len(ids), 256):
        a, b = np.nonzero(vectors[start:start + 256] @ vectors.T >= threshold)
        a += start
        keep = (a < b) & ((part[a] != part[b]) | (not across))
        a, b = a[keep], b[keep]
        earlier = np.zeros(len(a), bool)
        for bits in near.T:
            earlier |= (bits[a] & bits[b]) != 0
        a, b = a[~earlier], b[~earlier]
        links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        left.append(a)
        right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, root[a])
        if (root == before).all():
            return links, root


def _find_links(spark: SparkSession, usable: DataFrame, pivots: int, nearest: int, threshold: float) -> DataFrame:
    """``(id, root, links)``: per vector and list in which it has links their number and
    the smallest id that they lead to. ``usable`` has ``_id`` and vectors ``_v`` of one length."""
    chosen = usable.orderBy(F.xxhash64("_id"), "_id").limit(16 * pivots).select("_v").toArrow()["_v"]
    reference = choose_pivots(_matrix(chosen.combine_chunks()), pivots)

    def index(vectors: pa.Array) -> pa.Array:
        lists = pivot_lists(_matrix(vectors), reference, nearest) if len(vectors) else np.zeros((0, 1), np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(lists) + 1, dtype=np.int32) * lists.shape[1], lists.ravel())

    def compare(current: pa.Array, members: pa.Array) -> pa.Array:
        out = []
        for key, rows in zip(current.to_pylist(), members):
            rows = rows.values
            order = np.argsort(np.asarray(rows.field("_id")))
            rows = rows.take(pa.array(order))
            ids = np.asarray(rows.field("_id"))
            lists = np.asarray(rows.field("_lists").flatten()).reshape(len(ids), -1)
            links, root = compare_block(ids, np.asarray(rows.field("_part")), _matrix(rows.field("_v")),
                                        lists, key, len(reference), threshold)
            out.append([{"id": i, "links": n, "root": r} for i, n, r in
                        zip(ids.tolist(), links.tolist(), root.tolist()) if n])
        return pa.array(out, pa.list_(pa.struct(
            [("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))

    indexed = usable.withColumn("_lists", F.arrow_udf(index, "array<int>")("_v"))
    sizes = (indexed.select(F.explode("_lists").alias("_list")).groupBy("_list").count()
             .where("count > 1").select("_list", F.ceil(F.col("count") / (BLOCK / 2)).cast("int").alias("_parts")))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    members = (indexed.withColumn("_list", F.explode("_lists")).join(sizes, "_list")
               .withColumn("_part", F.pmod(F.xxhash64("_id"), F.col("_parts")).cast("int"))
               .withColumn("_other", other)
               .groupBy("_list", F.least("_part", "_other").alias("_i"), F.greatest("_part", "_other").alias("_j"))
               .agg(F.collect_list(F.struct("_id", "_part", "_v", "_lists")).alias("_members")))
    return stored(spark, members.select(F.explode(F.arrow_udf(
        compare, "array<struct<id long, links long, root long>>")("_list", "_members")).alias("_f"))
        .groupBy("_f.id", "_f.root").agg(F.sum("_f.links").alias("links")), "vector-links")


def near_duplicate_vectors(spark: SparkSession, table: DataFrame, vector_col: str = "embedding",
                           id_col: str = "vec_id", threshold: float = 0.9, pivots: int | None = None,
                           nearest: int | None = None) -> DataFrame:
    """Per row its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine, in double precision, is at least
    ``threshold``. ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the rows that are it. The pivots come from the vectors with the
    lowest id hash, 16 times as many as there are pivots; every vector is indexed. Pairs
    that share fewer than two of their ``nearest`` pivots are missed: about 3 to 6 % of
    the pairs at a cosine of 0.9, and fewer above. Both numbers follow the size of
    the table (:func:`index_size`) unless they are given.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing; neither do rows without an id. Vectors of different lengths
    do not link either, and each length is indexed on its own. Of rows with
    the same id, one is compared and all get its result. A list that holds many
    vectors is compared in blocks of bounded size.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (table.where(F.col(id_col).isNotNull() & F.exists(vector, lambda x: x != 0)
                          & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                     & (F.abs(x) < float("inf"))))
              .select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_v"))
              .dropDuplicates(["_id"]))
    found = None
    for size in usable.groupBy(F.size("_v").alias("n")).count().where("count > 1").orderBy("n").collect():
        by_size = index_size(size["count"])
        links = _find_links(spark, usable.where(F.size("_v") == size["n"]),
                            pivots or by_size[0], nearest or by_size[1], threshold)
        found = links if found is None else found.unionByName(links)
    result = table.select(F.col(id_col))
    component = F.col(id_col).cast("long")
    if found is None:
        return result.select(id_col, F.lit(0).cast("long").alias("n_links"), component.alias("component_id"),
                             F.lit(True).alias("kept"))
    roots = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (found.groupBy(F.col("id").alias("_node")).agg(F.sum("links").alias("n_links"))
              .join(roots.withColumnRenamed("node", "_node"), "_node", "left"))
    component = F.coalesce("root", component)
    return (result.join(linked, F.col(id_col) == F.col("_node"), "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col(id_col)).alias("kept")))
