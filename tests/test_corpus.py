"""The corpus jobs on a small hand-made corpus file."""

import math

import pytest
from pyspark.sql import functions as F

from rankkit.functions.text import strip_controls
from rankkit.operators.tfidf import document_frequency, term_frequency, tfidf, vector_lines
from rankkit.operators.tokens import remove_stopwords, tokenize
from rankkit.plans.corpus_index import corpus_index
from rankkit.sources.corpus import corpus_line, corpus_size, parse_corpus, rejected_lines

LINES = [
    "1\tThe cat sat on the mat",
    "2\tThe dog sat. Dog barks!",
    "3\tcat and dog\tignored field",
    "4\tthe and of",
    "5\t\tlost",
    "no tab here",
    "6\t",
    "",
]
STOP = ["the", "and", "of", "on"]


@pytest.fixture
def corpus(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    stop = spark.createDataFrame([(x,) for x in STOP], "term string")
    docs = parse_corpus(lines)
    toks = remove_stopwords(tokenize(docs, "doc_id", "text"), stop)
    tf = term_frequency(toks)
    size = corpus_size(lines)
    weights = tfidf(tf, document_frequency(tf), size.select("n_docs").scalar())
    return lines, stop, docs, weights, size


def test_accept_and_reject(corpus):
    lines, _, docs, _, size = corpus
    assert sorted(r.doc_id for r in docs.collect()) == ["1", "2", "3", "4", "5"]
    assert {r.doc_id: r.text for r in docs.collect()}["5"] == ""
    assert sorted(r.line for r in rejected_lines(lines).collect()) == ["", "6\t", "no tab here"]
    row = size.first()
    assert (row.n_docs, row.n_rejected) == (5, 3)


def test_weights_match_hand_computation(corpus):
    _, _, _, weights, _ = corpus
    got = {(r.doc_id, r.term): (r.tf, r.df, r.weight) for r in weights.collect()}
    want = {("1", "cat"): (1, 2), ("1", "mat"): (1, 1), ("1", "sat"): (1, 2),
            ("2", "barks"): (1, 1), ("2", "dog"): (2, 2), ("2", "sat"): (1, 2),
            ("3", "cat"): (1, 2), ("3", "dog"): (1, 2)}
    assert set(got) == set(want)
    for key, (tf, df) in want.items():
        assert got[key][:2] == (tf, df)
        assert math.isclose(got[key][2], tf * math.log(5 / df))


def test_integer_ratio_weights(corpus, spark):
    lines, stop, docs, _, size = corpus
    toks = remove_stopwords(tokenize(docs, "doc_id", "text"), stop)
    tf = term_frequency(toks)
    w = tfidf(tf, document_frequency(tf), size.select("n_docs").scalar(), integer_ratio=True)
    got = {(r.doc_id, r.term): r.weight for r in w.collect()}
    assert math.isclose(got[("1", "cat")], math.log(2))
    assert math.isclose(got[("2", "dog")], 2 * math.log(2))
    assert math.isclose(got[("1", "mat")], math.log(5))


def test_vector_line_format(corpus):
    _, _, _, weights, _ = corpus
    lines = {r.doc_id: r.line for r in vector_lines(weights).collect()}
    assert lines["3"] == "3\tcat_0.91629\tdog_0.91629\t"
    assert "4" not in lines and "5" not in lines


def test_export_lines_read_back(spark):
    # Made-up comment bodies with tabs and line breaks.
    rows = [(10, "a\tb\nc"), (11, None), (12, "  x  "), (13, "\t\r\n")]
    df = spark.createDataFrame(rows, "comment_id long, comment_body string")
    lines = df.select(corpus_line("comment_id", "comment_body").alias("line"))
    back = {r.doc_id: r.text for r in parse_corpus(lines).collect()}
    assert back == {"10": "a b c", "12": "x"}


def test_edges_keep_characters_before_a_final_line_separator(spark):
    got = spark.createDataFrame([("a \u0085",), (" b\r\n",)], "s string").select(strip_controls("s").alias("s"))
    assert [r.s for r in got.collect()] == ["a \u0085", "b"]


def test_null_lines_are_rejected(spark):
    lines = spark.createDataFrame([("1\ttext",), (None,), ("no tab",)], "line string")
    assert corpus_size(lines).first() == (1, 2)
    assert rejected_lines(lines).count() == 2


def test_corpus_index_uses_the_default_stop_list(spark, tmp_path):
    lines = ["1\tThe cat had it", "1\tcat", "2\tfrom THE dog", "bad"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(str(tmp_path / "corpus_lines.parquet"))
    got = {(r.doc_id, r.term): (r.tf, r.df, round(r.weight, 6)) for r in corpus_index(spark, str(tmp_path)).collect()}
    ln3 = round(math.log(3), 6)
    assert got == {("1", "cat"): (2, 1, round(2 * math.log(3), 6)), ("1", "had"): (1, 1, ln3),
                   ("2", "from"): (1, 1, ln3), ("2", "dog"): (1, 1, ln3)}
