"""Damped link ranking, one round at a time, with state in shared storage.

A round sets ``rank = (1 - d) + d * sum(rank(src) / out_degree(src))`` over
the link entries into each page. Pages without links pass nothing and
nothing is redistributed; a page without in-links gets ``1 - d``. The
iteration stops after the first round in which every page moved by less
than the tolerance, or at the round cap.

Scale design:

* Edges are collapsed once to distinct ``(src, dst, share)`` rows, where
  ``share = multiplicity / out_degree``, and stored with the job state.
* Sources with more distinct targets than a threshold are *heavy*. The
  threshold is chosen from the edge count so that there are at most
  :data:`MAX_HEAVY_SOURCES` of them, which bounds what is broadcast. Light
  edges are hash-partitioned by ``src`` once and cached, so each round
  shuffles only the rank table (one row per page), never the edges. Heavy
  edges stay spread evenly and meet a broadcast of their sources' ranks,
  so a hub with a third of all links is still split over many tasks.
* Contributions are summed per ``dst`` with map-side partial aggregation.
* After every round the ranks are written to the state folder and read
  back, which cuts lineage and lets a stopped job resume from the last
  stored round. The round's statistics are observed while the ranks are
  written (counted once per committed task), so the stop test costs no
  extra pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 0.1
MAX_ROUNDS = 100

#: Upper bound on heavy sources, i.e. on the rows broadcast each round.
MAX_HEAVY_SOURCES = 100_000
#: Sources with at most this many distinct targets are never heavy.
MIN_HEAVY_DEGREE = 10_000


def rank_contributions(edges: DataFrame, ranks: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(src, dst, contribution)``: one row per link entry, carrying
    ``rank(src) / out_degree(src)``."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    src_rank = ranks.select(F.col(id_col).alias("src"), F.col("rank").alias("_rank"))
    return (edges.join(deg, "src").join(src_rank, "src")
            .select("src", "dst", (F.col("_rank") / F.col("_deg")).alias("contribution")))


def pagerank_step(edges: DataFrame, ranks: DataFrame, damping: float = DAMPING,
                  id_col: str = "page_id") -> DataFrame:
    """``(id_col, prev_rank, rank)`` after one round from ``ranks`` (all pages)."""
    contrib = (rank_contributions(edges, ranks, id_col)
               .groupBy(F.col("dst").alias(id_col))
               .agg(F.sum("contribution").alias("_in")))
    return (ranks.join(contrib, id_col, "left")
            .select(id_col, F.col("rank").alias("prev_rank"),
                    (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                    .alias("rank")))


@dataclass
class RankResult:
    """Outcome of :func:`iterate`: final ranks ``(id, rank)``, rounds run in
    total, whether the last round passed for every page, and whether the
    run finished (``False`` when it stopped early on request)."""

    ranks: DataFrame
    iterations: int
    converged: bool
    finished: bool
    state_dir: str

    def trace(self) -> DataFrame:
        return read_trace(self.ranks.sparkSession, self.state_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _round_path(state_dir: str, r: int) -> str:
    return f"{state_dir}/rounds/round={r:05d}"


def read_trace(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per-round stats ``(round, n_converged, max_delta, total_rank,
    dangling_rank, n_nodes)`` stored by :func:`iterate`, one folder per round."""
    trace = spark.read.parquet(f"{state_dir}/trace")
    return trace.select(F.col("round").cast("int").alias("round"), "n_converged", "max_delta",
                        "total_rank", "dangling_rank", "n_nodes")


def _prepare(spark: SparkSession, edges: DataFrame, start: DataFrame, state_dir: str,
             heavy_min_degree: int) -> None:
    """Store distinct weighted edges (flagged heavy or light) and round 0."""
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m"))
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    shares = pairs.join(deg, "src").select(
        "src", "dst", (F.col("_m") / F.col("_deg")).alias("share"))
    shares.write.mode("overwrite").parquet(f"{state_dir}/shares")
    shares = spark.read.parquet(f"{state_dir}/shares")
    n_pairs = shares.count()
    threshold = max(heavy_min_degree, math.ceil(n_pairs / MAX_HEAVY_SOURCES))
    heavy = (shares.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > threshold).select("src"))
    heavy.write.mode("overwrite").parquet(f"{state_dir}/heavy_sources")
    dangling = start.join(deg.select(F.col("src").alias("id")), "id", "left_anti") \
        .select("id", F.lit(True).alias("_d"))
    round0 = (start.join(dangling, "id", "left")
              .select("id", F.col("rank").cast("double").alias("rank"),
                      F.col("rank").cast("double").alias("prev_rank"),
                      F.coalesce("_d", F.lit(False)).alias("dangling")))
    round0.write.mode("overwrite").parquet(_round_path(state_dir, 0))
    edges.unpersist()


def _final(spark: SparkSession, state_dir: str, last: int, converged: bool,
           finished: bool) -> RankResult:
    ranks = spark.read.parquet(_round_path(state_dir, last)).select("id", "rank")
    return RankResult(ranks, last, converged, finished, state_dir)


def iterate(spark: SparkSession, edges: DataFrame, start: DataFrame, state_dir: str,
            damping: float = DAMPING, tol: float = TOLERANCE, max_rounds: int = MAX_ROUNDS,
            fixed_rounds: int | None = None, stop_after: int | None = None,
            heavy_min_degree: int = MIN_HEAVY_DEGREE) -> RankResult:
    """Run (or resume) the iteration whose state lives in ``state_dir``.

    ``edges`` is ``(src, dst)``, one row per link entry; ``start`` is
    ``(id, rank)`` for every page. With ``fixed_rounds`` exactly that many
    rounds run and there is no convergence test. ``stop_after`` ends this
    call after that many new rounds, as an interrupted run would; calling
    again with the same ``state_dir`` continues from the last stored round
    and never repeats or skips one. Inputs are only read, never removed.
    ``heavy_min_degree`` is the smallest distinct out-degree that may mark
    a source as heavy.
    """
    trace_dir = f"{state_dir}/trace"
    last, converged = 0, False
    if _exists(spark, trace_dir):
        row = read_trace(spark, state_dir).orderBy(F.col("round").desc()).first()
        last = int(row["round"])
        converged = bool(row["n_converged"] == row["n_nodes"])
    elif not _exists(spark, _round_path(state_dir, 0)):
        _prepare(spark, edges, start, state_dir, heavy_min_degree)
    cap = fixed_rounds if fixed_rounds is not None else max_rounds

    def done(r: int, passed: bool) -> bool:
        if fixed_rounds is not None:
            return r >= fixed_rounds
        return r >= 1 and (passed or r >= cap)

    if done(last, converged):
        return _final(spark, state_dir, last, converged, True)

    shares = spark.read.parquet(f"{state_dir}/shares")
    heavy_ids = spark.read.parquet(f"{state_dir}/heavy_sources")
    has_heavy = heavy_ids.limit(1).count() > 0
    n_part = int(spark.conf.get("spark.sql.shuffle.partitions"))
    light = (shares.join(F.broadcast(heavy_ids), "src", "left_anti") if has_heavy else shares)
    # Sorted once here, the edges need no sort in any round's merge join.
    light = light.repartition(n_part, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    heavy = None
    if has_heavy:
        heavy = shares.join(F.broadcast(heavy_ids), "src", "left_semi") \
            .persist(StorageLevel.MEMORY_AND_DISK)
    ran = 0
    try:
        while not done(last, converged):
            if stop_after is not None and ran >= stop_after:
                return _final(spark, state_dir, last, converged, False)
            prev = spark.read.parquet(_round_path(state_dir, last))
            src_rank = prev.select(F.col("id").alias("src"), F.col("rank").alias("_r"))
            contrib = light.join(src_rank, "src").select(
                "dst", (F.col("share") * F.col("_r")).alias("_c"))
            if heavy is not None:
                heavy_rank = src_rank.join(F.broadcast(heavy_ids), "src", "left_semi")
                contrib = contrib.unionByName(
                    heavy.join(F.broadcast(heavy_rank), "src")
                    .select("dst", (F.col("share") * F.col("_r")).alias("_c")))
            inflow = contrib.groupBy(F.col("dst").alias("id")).agg(F.sum("_c").alias("_in"))
            new = (prev.join(inflow, "id", "left")
                   .select("id",
                           (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                           .alias("rank"),
                           F.col("rank").alias("prev_rank"), "dangling"))
            nxt = last + 1
            delta = F.abs(F.col("rank") - F.col("prev_rank"))
            obs = Observation(f"pagerank_round_{nxt}")
            new.observe(
                obs,
                F.count_if(delta < tol).alias("n_converged"),
                F.max(delta).alias("max_delta"),
                F.sum("rank").alias("total_rank"),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))
                .alias("dangling_rank"),
                F.count(F.lit(1)).alias("n_nodes"),
            ).write.mode("overwrite").parquet(_round_path(state_dir, nxt))
            stats = obs.get
            kinds = {"n_converged": "bigint", "max_delta": "double", "total_rank": "double",
                     "dangling_rank": "double", "n_nodes": "bigint"}
            spark.range(0, 1, 1, 1).select(
                *(F.lit(stats[name]).cast(kind).alias(name) for name, kind in kinds.items())
            ).write.mode("overwrite").parquet(f"{trace_dir}/round={nxt:05d}")
            last, converged, ran = nxt, stats["n_converged"] == stats["n_nodes"], ran + 1
    finally:
        light.unpersist()
        if heavy is not None:
            heavy.unpersist()
    return _final(spark, state_dir, last, converged, True)
