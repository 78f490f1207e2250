"""Results of jobs that restate or export what others return."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from rankkit.functions.text import has_han
from rankkit.plans import comment_jobs, corpus_jobs, graph_jobs, stream_jobs
from rankkit.sources.adjacency import parse_adjacency


def test_vectors_and_entries_hold_the_weights_of_the_index(spark, tables):
    want, entries = defaultdict(dict), set()
    for r in comment_jobs.comment_index(spark, tables).collect():
        want[r.doc_id][r.term] = r.weight
        shown = Decimal(r.weight).quantize(Decimal("0.00001"), ROUND_HALF_EVEN)
        text = f"{shown:,f}".rstrip("0").rstrip(".")
        entries.add((r.doc_id, r.term, f"{r.term}_{text or '0'}"))
    assert {r.comment_id: r.weights for r in comment_jobs.comment_vectors(spark, tables).collect()} == want
    assert {tuple(r) for r in comment_jobs.formatted_weights(spark, tables).collect()} == entries


def test_han_terms_are_split_by_the_longest_word(spark, tables):
    words = {r.word for r in comment_jobs.dictionary_load(spark, tables).collect()}
    longest = max(map(len, words))
    want = set()
    for r in comment_jobs.comment_tokens(spark, tables).withColumn("han", has_han("term")).collect():
        pieces, at = [], 0
        while at < len(r.term):
            fits = (n for n in range(longest, 1, -1) if r.term[at:at + n] in words and at + n <= len(r.term))
            size = next(fits, 1) if r.han else len(r.term)
            pieces.append(r.term[at:at + size])
            at += size
        want |= {(r.comment_id, r.pos, i, piece) for i, piece in enumerate(pieces)}
    got = comment_jobs.segment_han_runs(spark, tables)
    assert got.columns == ["comment_id", "pos", "piece_no", "piece"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_corpus_vectors_hold_every_weight(spark, tables):
    tf = {(r.doc_id, r.term): r.tf for r in corpus_jobs.term_frequency_job(spark, tables).collect()}
    df = {r.term: r.df for r in corpus_jobs.document_frequency_job(spark, tables).collect()}
    n_docs = corpus_jobs.corpus_size(spark, tables).first().n_docs
    want = defaultdict(str)
    for doc_id, term in sorted(tf):
        weight = Decimal(tf[doc_id, term] * math.log(n_docs / df[term])).quantize(Decimal("0.00001"), ROUND_HALF_EVEN)
        shown = f"{weight:,f}".rstrip("0").rstrip(".")
        want[doc_id] += f"{term}_{shown or '0'}\t"
    got = {r.doc_id: r.line for r in corpus_jobs.tfidf_vectors_job(spark, tables).collect()}
    assert got == {doc_id: f"{doc_id}\t{entries}" for doc_id, entries in want.items()}


def test_exported_adjacency_lines_read_back_as_the_ranked_graph(spark, tables):
    lines = graph_jobs.adjacency_lines_export(spark, tables)
    assert lines.columns == ["page_id", "line"]
    back = {r.page_id: (r.rank, r.links) for r in parse_adjacency(lines.select("line")).collect()}
    ranked = {r.page_id: (r.rank, r.links) for r in graph_jobs.pagerank_job(spark, tables).collect()}
    assert back.keys() == ranked.keys()
    for page, (rank, links) in ranked.items():
        assert back[page][1] == links and math.isclose(back[page][0], rank, rel_tol=1e-12)


def test_version_stream_passes_each_version_once(spark, odd_tables):
    want = {tuple(r) for r in comment_jobs.comments(spark, odd_tables).collect()}
    got = [tuple(r) for r in stream_jobs.streaming_comment_dedup(spark, odd_tables).collect()]
    assert len(got) == len({(r[0], r[6]) for r in got}) == len({(r[0], r[6]) for r in want})
    assert set(got) <= want


def test_terms_are_not_grouped_by_comment(spark, tables, capsys):
    comment_jobs.comment_term_frequency(spark, tables).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Aggregate(keys=[comment_id" not in plan


def test_a_usual_vocabulary_meets_term_counts_where_they_are(spark, tables, capsys):
    comment_jobs.comment_index(spark, tables).explain()
    assert "BroadcastHashJoin [term" in capsys.readouterr().out
