"""Estimate jobs on the stored tables, held to their error bounds against exact values."""

import math

from pyspark.sql import functions as F

from rankkit.functions.text import terms
from rankkit.operators import learn
from rankkit.plans import comment_jobs, estimate_jobs, graph_jobs, learn_jobs


def test_distinct_commenters_within_bounds(spark, tables):
    est = {r.article_id: r.n_users_est
           for r in estimate_jobs.approx_distinct_commenters(spark, tables).collect()}
    exact = {r.article_id: r.n for r in comment_jobs.comments(spark, tables)
             .groupBy("article_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for a, n in exact.items():
        if n <= 100:
            assert est[a] == n
        assert abs(est[a] - n) <= 0.1 * n


def test_length_quantiles_within_rank_error(spark, tables):
    lengths = sorted(r.n for r in comment_jobs.current_comments(spark, tables)
                     .select(F.size(terms("comment_body")).alias("n")).collect())
    n = len(lengths)
    got = {r.q: r.n_terms
           for r in estimate_jobs.approx_comment_length_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        lo = lengths[max(0, math.ceil((q - 0.01) * n) - 1)]
        hi = lengths[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
        assert v in lengths and lo <= v <= hi


def test_document_frequency_never_undercounts(spark, tables):
    est = {r.term: r.df_est for r in estimate_jobs.approx_document_frequency(spark, tables).collect()}
    exact = {r.term: r.df for r in comment_jobs.comment_document_frequency(spark, tables).collect()}
    n_docs = comment_jobs.current_comments(spark, tables).count()
    assert set(est) == set(exact)
    over = [est[t] - exact[t] for t in exact]
    assert min(over) >= 0
    assert max(over) <= 0.01 * n_docs
    assert sum(o <= 0.001 * n_docs for o in over) >= 0.99 * len(over)


def test_top_terms_within_bounds(spark, tables):
    got = {r.term: r.cf_est for r in estimate_jobs.approx_top_terms(spark, tables).collect()}
    cf = {r.term: r.cf for r in comment_jobs.term_collection_frequency(spark, tables).collect()}
    n_content = sum(cf.values())
    ranked = sorted(cf.values(), reverse=True)
    cf100 = ranked[min(99, len(ranked) - 1)]
    assert len(got) == min(100, len(cf))
    for t, c in cf.items():
        if c >= 1.1 * cf100:
            assert t in got
    for t, e in got.items():
        assert cf[t] >= 0.9 * cf100
        assert abs(e - cf[t]) <= 0.01 * n_content


def test_classifier_scores_are_probabilities(spark, tables):
    scores = learn_jobs.editors_pick_classifier(spark, tables)
    later = comment_jobs.current_comments(spark, tables).where(
        F.col("create_ts") >= F.to_timestamp(F.lit(learn_jobs.SCORING_START)))
    rows = scores.collect()
    assert len(rows) == later.count()
    assert all(0.0 <= r.p_pick <= 1.0 for r in rows)


def test_random_walk_ranks_track_the_exact_ranks(spark, tables):
    est = {r.page_id: r.rank_est for r in graph_jobs.monte_carlo_pagerank(spark, tables).collect()}
    ref = {r.page_id: r.rank for r in graph_jobs.pagerank_job(spark, tables).collect()}
    assert set(est) == set(ref)
    assert abs(sum(est.values()) - sum(ref.values())) <= 0.02 * sum(ref.values())
    for p, r in ref.items():
        if r >= 10:
            assert abs(est[p] - r) <= 0.1 * r


def test_stop_words_are_left_out_of_term_arrays(spark):
    docs = spark.createDataFrame([(1, ["the", "fox", "the", "fox"]), (2, ["the"]), (3, [])], "id int, terms array<string>")
    stop = spark.createDataFrame([("the",)], "term string")
    assert {r.id: r.terms for r in learn.without_stopwords(docs, stop).collect()} == {1: ["fox", "fox"], 2: [], 3: []}
