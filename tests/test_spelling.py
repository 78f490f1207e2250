"""Suggested spellings against comparing every pair of terms."""

import os
import random

import pytest

from rankkit.operators.spelling import closest_terms
from rankkit.plans import comment_jobs, spelling_jobs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(term, vocabulary):
    found = [(d, -df, word) for word, df in vocabulary.items()
             if abs(len(word) - len(term)) <= len(term) // 3 and (d := distance(term, word)) <= len(term) // 3]
    d, df, word = min(found, default=(None, None, None))
    return word, d, df and -df


def test_every_closest_spelling_is_found(spark):
    rng = random.Random(3)
    vocabulary = {"".join(rng.choices("abé文", k=rng.randint(1, 13))): rng.randint(1, 3) for _ in range(2000)}
    terms = {"".join(rng.choices("abé文", k=rng.randint(1, 14))) for _ in range(400)} - vocabulary.keys()
    got = closest_terms(spark.createDataFrame([(t,) for t in terms], "term string"),
                        spark.createDataFrame(list(vocabulary.items()), "term string, df long"))
    want = {(t, *closest(t, vocabulary)) for t in terms}
    assert {tuple(r) for r in got.collect()} == {row for row in want if row[1]}
    assert any(row[2] == 4 for row in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_for_logged_searches(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    vocabulary = {r.term: r.df for r in comment_jobs.comment_document_frequency(spark, base).collect()}
    asked = {}
    for r in comment_jobs.query_terms(spark, base).collect():
        asked.setdefault(r.term, set()).add(r.query_id)
    want = {(t, len(ids), *closest(t, vocabulary)) for t, ids in asked.items() if t not in vocabulary}
    got = spelling_jobs.search_term_suggestions(spark, base)
    assert got.columns == ["term", "n_queries", "suggestion", "distance", "df"]
    assert {tuple(r) for r in got.collect()} == want and want
