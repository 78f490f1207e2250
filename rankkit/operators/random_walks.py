"""Link ranks estimated from random surfer walks.

With the damped round ``x = (1 - d) + d * P^T x`` (no redistribution from
pages without links), ``x = (1 - d) * sum_k (d P^T)^k 1``. So if every page
starts ``R`` walkers, and at each step a walker stops with probability
``1 - d`` (or at a page without links) and otherwise follows one of its
page's link entries chosen uniformly, the expected number of visits to a
page, divided by ``R`` and times ``1 - d``, is its rank.

Scale design: walkers at the same page are alike, so only their number is kept. They
are drawn one by one, but inside the task that holds their page's links, and leave it as
one count per page they reach: however many walkers there are, at most a row per link is
shuffled. The links are partitioned by page once and kept, in blocks, so that a page with
very many links is not one huge row. Link entries are numbered in ``(src, dst)`` order
with a range-partitioned global numbering for that, never in one task.

Random draws are hashes of (page, walker, step, seed), not ``rand()``: a task
that is recomputed after a lost executor makes exactly the same moves. That
also lets several hops run in one job; the numbers of walkers and visits are
written after every block of hops, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators.ranking import global_rank

DAMPING = 0.85
WALKERS_PER_PAGE = 64
#: Hops chained in one Spark job.
HOPS_PER_JOB = 8
#: Links of a page that one row holds, and walkers that are drawn as one array, at most.
LINKS_PER_ROW, WALKERS_AT_ONCE = 50_000, 4096

_SCALE = float(1 << 53)
_MOVES = "array<struct<id:bigint,n:bigint,v:bigint>>"


def _uniform(page: Column, walker: Column, step: int, salt: int, seed: int) -> Column:
    """A uniform draw in [0, 1) fixed by page, walker, step and seed."""
    h = F.xxhash64(page, walker, F.lit(step), F.lit(salt), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def link_rows(edges: DataFrame) -> DataFrame:
    """``(id, deg, start, links)``: the ``deg`` link targets of each page in rows of at most
    :data:`LINKS_PER_ROW`; ``links`` are those from number ``start`` on."""
    numbered = (global_rank(edges.select("src", "dst"), [F.col("src"), F.col("dst")], "g")
                .select(F.col("src").alias("id"), "dst", "g"))
    pages = numbered.groupBy("id").agg(F.min("g").alias("first"), F.count(F.lit(1)).alias("deg"))
    number = F.col("g") - F.col("first")
    return (numbered.join(pages, "id")
            .groupBy("id", "deg", (number - number % LINKS_PER_ROW).alias("start"))
            .agg(F.array_sort(F.collect_list(F.struct("g", "dst")))["dst"].alias("links")))


def _hop(walkers: DataFrame, links: DataFrame, step: int, damping: float, seed: int) -> DataFrame:
    """Move the ``n`` walkers of every page one step and add those that arrive to the
    page's visits ``v``."""
    some = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(WALKERS_AT_ONCE).cast("bigint")))
    at = walkers.join(links, "id", "left").select("*", some.alias("_from"))
    last = F.least(F.col("n"), F.col("_from") + WALKERS_AT_ONCE) - 1

    def move(walker: Column) -> Column:
        pick = F.floor(_uniform(F.col("id"), walker, step, 1, seed) * F.col("deg")) - F.col("start")
        to = F.when(_uniform(F.col("id"), walker, step, 0, seed) < damping, F.get("links", pick.cast("int")))
        one = F.lit(1).cast("bigint")
        return F.struct(to.alias("id"), one.alias("n"), one.alias("v"))

    moved = F.when((F.col("n") > 0) & F.col("deg").isNotNull(), F.transform(F.sequence("_from", last), move))
    stays = F.struct(F.when((F.col("_from") == 0) & (F.coalesce("start", F.lit(0)) == 0), F.col("id")).alias("id"),
                     F.lit(0).cast("bigint").alias("n"), F.col("v"))
    rows = F.concat(F.array(stays).cast(_MOVES), F.coalesce(moved.cast(_MOVES), F.array().cast(_MOVES)))
    return (at.select(F.inline(rows)).where("id is not null")
            .groupBy("id").agg(F.sum("n").alias("n"), F.sum("v").alias("v")))


def walk_ranks(spark: SparkSession, edges: DataFrame, nodes: DataFrame, work: str,
               walkers_per_page: int = WALKERS_PER_PAGE, damping: float = DAMPING,
               seed: int = 11, hops_per_job: int = HOPS_PER_JOB) -> DataFrame:
    """``(id, rank_est)`` for every page of ``nodes`` (column ``id``).

    ``edges`` is ``(src, dst)``, one row per link entry. Walks run until no
    walker is left; the visits of each page are stored under ``work`` block by block.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = link_rows(edges).repartition(parts, "id").persist()
    n = F.lit(walkers_per_page).cast("bigint")
    nodes.select("id", n.alias("n"), n.alias("v")).write.mode("overwrite").parquet(f"{work}/blocks/block=0")
    block, step = 0, 0
    while True:
        walkers = (spark.read.parquet(f"{work}/blocks/block={block}").where("n > 0")
                   .select("id", "n", F.lit(0).cast("bigint").alias("v")))
        if walkers.isEmpty():
            break
        for _ in range(hops_per_job):
            walkers = _hop(walkers, links, step, damping, seed)
            step += 1
        block += 1
        walkers.write.mode("overwrite").parquet(f"{work}/blocks/block={block}")
    links.unpersist()
    scale = (1.0 - damping) / walkers_per_page
    return (spark.read.parquet(f"{work}/blocks").groupBy("id")
            .agg((F.sum("v") * F.lit(scale)).alias("rank_est")))
