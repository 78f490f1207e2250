"""Jobs over an adjacency-line graph file (``id rank link ...`` per line).

The graph's pages are the ids with a line plus every link target. A page's
starting rank is the sum of its lines' ranks, 1.0 without a line; its links
are those of all its lines, repeats and self-links kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators import graph, pagerank
from rankkit.operators.random_walks import walk_ranks
from rankkit.operators.ranking import top_k
from rankkit.session import run_dir
from rankkit.sources.adjacency import adjacency_lines, parse_adjacency, write_lines
from rankkit.sources.tables import table

#: Ranks are compared at this many decimals when ordering pages (see
#: :data:`rankkit.plans.url_jobs.RANK_DECIMALS`).
RANK_DECIMALS = 9


def rank_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "rank_lines")


def read_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, rank, links)``, one row per non-blank line."""
    return parse_adjacency(rank_lines(spark, base))


def graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """``(src, dst)``, one row per link entry."""
    return graph.graph_edges(read_adjacency(spark, base))


def _graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    adj = read_adjacency(spark, base)
    edges = graph.graph_edges(adj)
    nodes = graph.graph_nodes(edges, adj)
    return adj, edges, nodes


def _stored_graph(spark: SparkSession, base: str, state_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The graph as a job with state in ``state_dir`` first read it; the lines are parsed once."""
    path = f"{state_dir}/adjacency"
    if not pagerank._exists(spark, path):
        read_adjacency(spark, base).write.mode("overwrite").parquet(path)
    adj = spark.read.parquet(path)
    edges = graph.graph_edges(adj)
    return adj, edges, graph.graph_nodes(edges, adj)


def graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id)``: pages with a line or an in-link."""
    return _graph(spark, base)[2]


def page_out_degree(spark: SparkSession, base: str) -> DataFrame:
    _, edges, nodes = _graph(spark, base)
    return graph.out_degree(edges, nodes)


def page_in_degree(spark: SparkSession, base: str) -> DataFrame:
    _, edges, nodes = _graph(spark, base)
    return graph.in_degree(edges, nodes)


def starting_ranks(spark: SparkSession, base: str) -> DataFrame:
    adj, _, nodes = _graph(spark, base)
    return graph.starting_ranks(adj, nodes)


def adjacency_lists(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, rank, links)``: one row per page, lines merged."""
    adj, edges, nodes = _graph(spark, base)
    return graph.adjacency_lists(edges, graph.starting_ranks(adj, nodes))


def dangling_pages(spark: SparkSession, base: str) -> DataFrame:
    adj, edges, nodes = _graph(spark, base)
    return graph.dangling_pages(edges, nodes, adj)


def graph_profile(spark: SparkSession, base: str) -> DataFrame:
    adj, edges, _ = _graph(spark, base)
    return graph.graph_profile(rank_lines(spark, base), adj, edges)


def rank_contributions(spark: SparkSession, base: str) -> DataFrame:
    adj, edges, nodes = _graph(spark, base)
    return pagerank.rank_contributions(edges, graph.starting_ranks(adj, nodes))


def pagerank_one_step(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, prev_rank, rank)`` after one round from the starting ranks."""
    adj, edges, nodes = _graph(spark, base)
    return pagerank.pagerank_step(edges, graph.starting_ranks(adj, nodes))


def pagerank_first_step_convergence(spark: SparkSession, base: str,
                                    tol: float = pagerank.TOLERANCE) -> DataFrame:
    """One row: pages, pages that moved by less than ``tol``, largest move."""
    step = pagerank_one_step(spark, base)
    delta = F.abs(F.col("rank") - F.col("prev_rank"))
    return step.agg(F.count(F.lit(1)).alias("n_nodes"),
                    F.count_if(delta < tol).alias("n_converged"),
                    F.max(delta).alias("max_delta"))


def run_pagerank(spark: SparkSession, base: str, state_dir: str, **kwargs) -> pagerank.RankResult:
    """Run or resume the iteration over the graph file with state in ``state_dir``."""
    adj, edges, nodes = _stored_graph(spark, base, state_dir)
    start = graph.starting_ranks(adj, nodes).withColumnRenamed("page_id", "id")
    return pagerank.iterate(spark, edges, start, state_dir, **kwargs)


def pagerank_ten_rounds(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, rank)`` after exactly ten rounds, no convergence test."""
    res = run_pagerank(spark, base, run_dir(spark, "pagerank_ten_rounds"), fixed_rounds=10)
    return res.ranks.withColumnRenamed("id", "page_id")


def _job_result(spark: SparkSession, base: str, res: pagerank.RankResult) -> DataFrame:
    _, edges, _ = _stored_graph(spark, base, res.state_dir)
    ranks = res.ranks.withColumnRenamed("id", "page_id")
    return (graph.adjacency_lists(edges, ranks)
            .withColumn("iterations", F.lit(res.iterations).cast("int"))
            .withColumn("converged", F.lit(res.converged)))


def finish_pagerank_job(spark: SparkSession, base: str, state_dir: str,
                        stop_after: int | None = None) -> DataFrame | None:
    """The adjacency-line ranking job with state in ``state_dir``.

    Parses the lines (failing on a malformed one), iterates until every page
    settles, stores ``result`` and the final adjacency ``lines`` in the state
    folder and returns the stored result. A finished job returns its stored
    result without new rounds. With ``stop_after`` the call ends after that
    many rounds and returns ``None``.
    """
    result_path = f"{state_dir}/result"
    if pagerank._exists(spark, result_path):
        return spark.read.parquet(result_path)
    res = run_pagerank(spark, base, state_dir, stop_after=stop_after)
    if not res.finished:
        return None
    # The result marks the job as finished, so the lines are written before it.
    out = _job_result(spark, base, res)
    write_lines(adjacency_lines(out), f"{state_dir}/lines")
    out.write.mode("overwrite").parquet(result_path)
    return spark.read.parquet(result_path)


def pagerank_job(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, rank, links, iterations, converged)`` of the full job."""
    return finish_pagerank_job(spark, base, run_dir(spark, "pagerank_job"))


def pagerank_resume(spark: SparkSession, base: str, stop_round: int = 3) -> DataFrame:
    """Stop the job after ``stop_round`` stored rounds, restart it, and return
    the restarted run's result (equal to an unbroken run)."""
    state = run_dir(spark, "pagerank_resume")
    first = finish_pagerank_job(spark, base, state, stop_after=stop_round)
    return first if first is not None else finish_pagerank_job(spark, base, state)


def adjacency_lines_export(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, line)``: the ranked graph as adjacency lines, written to a
    fresh output folder and read back."""
    state = run_dir(spark, "pagerank_export")
    stored = finish_pagerank_job(spark, base, state)
    lines = spark.read.text(f"{state}/lines")
    return lines.select(
        F.split(F.col("value"), "\t", 2)[0].cast("bigint").alias("page_id"),
        F.col("value").alias("line"))


def pagerank_round_trace(spark: SparkSession, base: str) -> DataFrame:
    """``(round, n_converged, max_delta, total_rank, dangling_rank)`` per round."""
    res = run_pagerank(spark, base, run_dir(spark, "pagerank_trace"))
    return res.trace().select("round", "n_converged", "max_delta", "total_rank",
                              "dangling_rank")


def pagerank_top_pages(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """``(position, page_id, rank)``: the ``k`` best-ranked pages."""
    res = run_pagerank(spark, base, run_dir(spark, "pagerank_top"))
    ranks = res.ranks.withColumnRenamed("id", "page_id")
    best = top_k(ranks, [F.round("rank", RANK_DECIMALS).desc(), F.col("page_id").asc()], k)
    return best.select(F.col("position").cast("int"), "page_id", "rank")


def monte_carlo_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, rank_est)``: link ranks estimated from random surfer walks."""
    _, edges, nodes = _graph(spark, base)
    est = walk_ranks(spark, edges, nodes.withColumnRenamed("page_id", "id"),
                     run_dir(spark, "random_walks"))
    return est.withColumnRenamed("id", "page_id")
