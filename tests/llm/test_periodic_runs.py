"""Periodic runs against a search over every period."""

import random

import numpy as np

from rankkit.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words, min_length):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j + p - i >= min_length:
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((start, p, end) for (start, end), p in found.items())


def nested_repeats(rng, length, words):
    """Words with repeats inside repeats."""
    out = []
    while len(out) < length:
        part = out[-rng.randint(1, len(out)):] if out and rng.random() < 0.5 else \
            [rng.randrange(words) for _ in range(rng.randint(1, 5))]
        out += part * rng.randint(1, 6)
    return out[:length]


def test_every_run_is_found():
    rng = random.Random(5)
    for _ in range(1500):
        root = nested_repeats(rng, rng.randint(1, 60), rng.choice([1, 2, 2, 3]))
        words = (nested_repeats(rng, rng.randint(0, 20), 2) + root * 3)[:rng.randint(0, 3 * len(root) + 20)]
        least = rng.choice([1, 12])
        got = [(start, p, end) for start, end, p in find_runs(np.array(words, np.int64), least).tolist()]
        assert got == all_runs(words, least)


def collapsed(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = collapse_runs(df).orderBy("doc_id").collect()
    return [([tuple(run) for run in r.runs], r.collapsed) for r in rows]


def test_runs_of_texts(spark):
    phrase = "buy it now and save"
    texts = ["to  start\t" + " ".join([phrase] * 3) + " the end", None, "", " \n ", "a b c", " ".join(["ha"] * 12),
             " ".join(["ha"] * 11), "x y " * 6 + "x y " * 6]
    got = collapsed(spark, texts)
    assert got[0] == ([(2, 15, 5)], f"to start {phrase} the end")
    assert got[1:5] == [([], ""), ([], ""), ([], ""), ([], "a b c")]
    assert got[5:] == [([(0, 12, 1)], "ha"), ([], " ".join(["ha"] * 11)), ([(0, 12, 1)], "x y")]


def test_texts_do_not_run_into_each_other_and_long_ones_are_whole(spark):
    long = " ".join(str(i % 70_000) for i in range(200_000))
    got = collapsed(spark, ["ha " * 7, "ha " * 7, long])
    assert got[0] == got[1] == ([], " ".join(["ha"] * 7))
    assert got[2] == ([(0, 200_000, 70_000)], " ".join(map(str, range(70_000))))
    assert collapse_runs(spark.createDataFrame([], "text string, runs int")).collect() == []
