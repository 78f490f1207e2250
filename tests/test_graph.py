"""Graph tables and link ranking on small hand-made graphs."""

import pytest
from pyspark.sql import functions as F

from rankkit.operators import graph, pagerank
from rankkit.plans import graph_jobs
from rankkit.sources.adjacency import adjacency_lines, parse_adjacency

TEN_PAGES = ["1 1.0 2 3 4", "2 1.0 1 5", "3 1.0 1", "4 1.0 3 6", "5 1.0 1 7",
             "6 1.0 1 8", "7 1.0 9", "8 1.0 1 10", "9 1.0 1 2", "10 1.0 1"]
ROUND_1 = {1: 3.975, 2: 0.858333, 3: 0.858333, 4: 0.433333, 5: 0.575, 6: 0.575,
           7: 0.575, 8: 0.575, 9: 1.0, 10: 0.575}
ROUND_7 = {1: 3.162722, 2: 1.288368, 3: 1.503287, 4: 1.066447, 5: 0.693929,
           6: 0.586840, 7: 0.441608, 8: 0.406030, 9: 0.527733, 10: 0.323036}
ROUND_10 = {1: 3.181727, 2: 1.276725, 3: 1.500260, 4: 1.052248, 5: 0.692907,
            6: 0.598012, 7: 0.443214, 8: 0.402703, 9: 0.529492, 10: 0.322710}
EDGE_CASES = ["1 1.0 2 2 3", "  2 1.0 2 4", "3 1.0", "", "5\t1.0 ", "6 1.0 1"]
EDGE_ONE_STEP = {1: 1.0, 2: 1.141667, 3: 0.433333, 4: 0.575, 5: 0.15, 6: 0.15}


def build(spark, lines):
    adj = parse_adjacency(spark.createDataFrame([(x,) for x in lines], "line string"))
    edges = graph.graph_edges(adj)
    nodes = graph.graph_nodes(edges, adj)
    return adj, edges, nodes, graph.starting_ranks(adj, nodes)


def ranks_of(df, col="rank"):
    return {r["page_id"] if "page_id" in r else r["id"]: r[col] for r in df.collect()}


def assert_close(got, want, tol=1e-6):
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < tol, (k, got[k], want[k])


def test_one_step_ten_pages(spark):
    _, edges, _, start = build(spark, TEN_PAGES)
    assert_close(ranks_of(pagerank.pagerank_step(edges, start)), ROUND_1)


def test_one_step_edge_cases(spark):
    _, edges, nodes, start = build(spark, EDGE_CASES)
    step = pagerank.pagerank_step(edges, start)
    assert_close(ranks_of(step), EDGE_ONE_STEP)
    deg = {r.page_id: r.out_degree for r in graph.out_degree(edges, nodes).collect()}
    assert deg == {1: 3, 2: 2, 3: 0, 4: 0, 5: 0, 6: 1}


def test_iteration_stops_after_round_seven(spark, work):
    _, edges, _, start = build(spark, TEN_PAGES)
    res = pagerank.iterate(spark, edges, start.withColumnRenamed("page_id", "id"), work)
    assert (res.iterations, res.converged) == (7, True)
    assert_close(ranks_of(res.ranks), ROUND_7)
    passed = [r.n_converged for r in res.trace().orderBy("round").collect()]
    assert passed == [1, 1, 3, 5, 8, 9, 10]


def test_ten_fixed_rounds(spark, work):
    _, edges, _, start = build(spark, TEN_PAGES)
    res = pagerank.iterate(spark, edges, start.withColumnRenamed("page_id", "id"), work,
                           fixed_rounds=10)
    assert res.iterations == 10
    assert_close(ranks_of(res.ranks), ROUND_10)


def test_heavy_sources_give_the_same_ranks(spark, tmp_path):
    _, edges, _, start = build(spark, TEN_PAGES)
    start = start.withColumnRenamed("page_id", "id")
    split = pagerank.iterate(spark, edges, start, str(tmp_path / "a"), heavy_min_degree=1)
    assert_close(ranks_of(split.ranks), ROUND_7)


def test_resume_equals_unbroken_run(spark, tmp_path):
    _, edges, _, start = build(spark, TEN_PAGES)
    start = start.withColumnRenamed("page_id", "id")
    state = str(tmp_path / "state")
    first = pagerank.iterate(spark, edges, start, state, stop_after=3)
    assert (first.finished, first.iterations) == (False, 3)
    again = pagerank.iterate(spark, edges, start, state)
    assert (again.finished, again.iterations, again.converged) == (True, 7, True)
    assert_close(ranks_of(again.ranks), ROUND_7)
    done = pagerank.iterate(spark, edges, start, state)
    assert done.iterations == 7


def test_total_rank_law(spark, work):
    _, edges, _, start = build(spark, EDGE_CASES)
    res = pagerank.iterate(spark, edges, start.withColumnRenamed("page_id", "id"), work,
                           fixed_rounds=3)
    trace = res.trace().orderBy("round").collect()
    n = 6
    before_total, before_dangling = 6.0, 3.0
    for row in trace:
        assert abs(row.total_rank - (0.15 * n + 0.85 * (before_total - before_dangling))) < 1e-9
        before_total, before_dangling = row.total_rank, row.dangling_rank


@pytest.mark.parametrize("bad", ["7", "x 1.0 2", "8 1.0 y"])
def test_malformed_lines_fail(spark, bad):
    lines = spark.createDataFrame([("1 1.0 2",), (bad,)], "line string")
    with pytest.raises(Exception, match="malformed adjacency line"):
        parse_adjacency(lines).select("page_id").collect()


def test_adjacency_lines_round_trip(spark):
    adj, edges, _, start = build(spark, EDGE_CASES + ["1 0.3333333333333333 6"])
    lists = graph.adjacency_lists(edges, start)
    lines = adjacency_lines(lists).select("line")
    back = parse_adjacency(lines)
    got = sorted((r.page_id, r.rank, tuple(r.links)) for r in back.collect())
    want = sorted((r.page_id, r.rank, tuple(r.links)) for r in lists.collect())
    assert got == want


def test_profile_counts(spark):
    lines = spark.createDataFrame([(x,) for x in EDGE_CASES], "line string")
    adj, edges, _, _ = build(spark, EDGE_CASES)
    row = graph.graph_profile(lines, adj, edges).first().asDict()
    assert row == {"n_lines": 5, "n_pages": 6, "n_links": 6, "n_dangling": 3,
                   "n_no_inlinks": 2, "n_repeated_links": 1, "n_self_links": 1,
                   "n_target_only": 1, "n_multi_line": 0}


@pytest.mark.parametrize("line", ["5 NaN 2", "5 Infinity", "5 1d 2", "5 1e999"])
def test_ranks_must_be_finite_decimals(spark, line):
    with pytest.raises(Exception, match="malformed adjacency line"):
        parse_adjacency(spark.createDataFrame([(line,)], "line string")).collect()


def test_a_restarted_job_does_not_read_the_lines_again(spark, work):
    lines = [("1 1.0 2 3",), ("2 1.0 3",), ("3 1.0 1",)]
    spark.createDataFrame(lines, "line string").write.parquet(f"{work}/tables/rank_lines.parquet")
    assert graph_jobs.finish_pagerank_job(spark, f"{work}/tables", f"{work}/state", stop_after=1) is None
    rows = graph_jobs.finish_pagerank_job(spark, f"{work}/no-tables-here", f"{work}/state").collect()
    assert {(r.page_id, tuple(r.links)) for r in rows} == {(1, (2, 3)), (2, (3,)), (3, (1,))}
    assert all(r.converged and r.iterations > 1 for r in rows)


def test_each_round_adds_one_file_to_the_trace(spark, work):
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "src long, dst long")
    start = graph.graph_nodes(edges, id_col="id").withColumn("rank", F.lit(1.0))
    pagerank.iterate(spark, edges, start, work, fixed_rounds=2)
    assert len(pagerank.read_trace(spark, work).inputFiles()) == 2
