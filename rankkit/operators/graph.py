"""Link-graph tables derived from adjacency rows or link pairs.

A graph is kept as edge rows ``(src, dst)``, one per link entry, repeats
and self-links included. Degrees and node lists are grouped counts with
map-side partial aggregation, so hub pages never gather their links in one
task; only :func:`adjacency_lists` builds per-page arrays, for export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.text import strip_controls


def graph_edges(adjacency: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(src, dst)``: one row per link entry of every adjacency row."""
    return adjacency.select(F.col(id_col).alias("src"), F.explode("links").alias("dst"))


def graph_nodes(edges: DataFrame, seeded: DataFrame | None = None,
                id_col: str = "page_id") -> DataFrame:
    """``(id_col)``: every page that has a row in ``seeded`` or is a link end."""
    ids = edges.select(F.col("src").alias(id_col)).unionByName(
        edges.select(F.col("dst").alias(id_col)))
    if seeded is not None:
        ids = ids.unionByName(seeded.select(id_col))
    return ids.distinct()


def out_degree(edges: DataFrame, nodes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(id_col, out_degree)``, 0 for pages without links."""
    deg = edges.groupBy(F.col("src").alias(id_col)).agg(F.count(F.lit(1)).alias("out_degree"))
    return (nodes.join(deg, id_col, "left")
            .select(id_col, F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def in_degree(edges: DataFrame, nodes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(id_col, in_degree)``, 0 for pages nobody links to."""
    deg = edges.groupBy(F.col("dst").alias(id_col)).agg(F.count(F.lit(1)).alias("in_degree"))
    return (nodes.join(deg, id_col, "left")
            .select(id_col, F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def starting_ranks(adjacency: DataFrame, nodes: DataFrame, id_col: str = "page_id",
                   default: float = 1.0) -> DataFrame:
    """``(id_col, rank)``: the sum of a page's line ranks, ``default`` without one."""
    seeded = adjacency.groupBy(id_col).agg(F.sum("rank").alias("rank"))
    return (nodes.join(seeded, id_col, "left")
            .select(id_col, F.coalesce("rank", F.lit(default)).alias("rank")))


def adjacency_lists(edges: DataFrame, ranks: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(id_col, rank, links)``: links ascending with repeats, empty when none."""
    links = edges.groupBy(F.col("src").alias(id_col)).agg(
        F.sort_array(F.collect_list("dst")).alias("links"))
    return (ranks.join(links, id_col, "left")
            .select(id_col, "rank",
                    F.coalesce("links", F.array().cast(links.schema["links"].dataType))
                    .alias("links")))


def dangling_pages(edges: DataFrame, nodes: DataFrame, seeded: DataFrame,
                   id_col: str = "page_id") -> DataFrame:
    """``(id_col, has_line, in_degree)`` for pages without out-links."""
    outs = out_degree(edges, nodes, id_col).where(F.col("out_degree") == 0)
    lined = seeded.select(id_col).distinct().withColumn("has_line", F.lit(True))
    return (outs.join(in_degree(edges, nodes, id_col), id_col)
            .join(lined, id_col, "left")
            .select(id_col, F.coalesce("has_line", F.lit(False)).alias("has_line"), "in_degree"))


def graph_profile(lines: DataFrame, adjacency: DataFrame, edges: DataFrame,
                  id_col: str = "page_id") -> DataFrame:
    """One row of graph counts: lines, pages, links, dangling pages, pages
    without in-links, repeated and self links, target-only and multi-line pages."""
    per_page = (edges.select(F.col("src").alias(id_col), F.lit(1).alias("o"), F.lit(0).alias("i"),
                             F.lit(0).alias("l"))
                .unionByName(edges.select(F.col("dst").alias(id_col), F.lit(0).alias("o"),
                                          F.lit(1).alias("i"), F.lit(0).alias("l")))
                .unionByName(adjacency.select(id_col, F.lit(0).alias("o"), F.lit(0).alias("i"),
                                              F.lit(1).alias("l")))
                .groupBy(id_col).agg(F.sum("o").alias("o"), F.sum("i").alias("i"),
                                     F.sum("l").alias("l")))
    pages = per_page.agg(F.count(F.lit(1)).alias("n_pages"),
                         F.count_if(F.col("o") == 0).alias("n_dangling"),
                         F.count_if(F.col("i") == 0).alias("n_no_inlinks"),
                         F.count_if(F.col("l") == 0).alias("n_target_only"),
                         F.count_if(F.col("l") > 1).alias("n_multi_line"))
    pairs = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
             .agg(F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("n_links"),
                  F.coalesce(F.sum(F.col("m") - 1), F.lit(0)).cast("bigint").alias("n_repeated_links"),
                  F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0))
                  .cast("bigint").alias("n_self_links")))
    n_lines = lines.where(strip_controls("line") != "").agg(F.count(F.lit(1))).scalar()
    p = pages.select(F.struct("*").alias("p")).scalar()
    return pairs.select(
        n_lines.alias("n_lines"), p["n_pages"].alias("n_pages"), "n_links",
        p["n_dangling"].alias("n_dangling"), p["n_no_inlinks"].alias("n_no_inlinks"),
        "n_repeated_links", "n_self_links", p["n_target_only"].alias("n_target_only"),
        p["n_multi_line"].alias("n_multi_line"))
