import random

from pyspark.sql import functions as F

from rankkit.operators.sketches import (approx_quantiles, count_min_frequency,
                                        distinct_estimate, heavy_hitters)


def test_distinct_estimate_is_exact_for_small_groups(spark):
    rows = [("a", i % 37) for i in range(500)] + [("b", 1), ("b", 1), ("c", None)]
    df = spark.createDataFrame(rows, "k string, u long")
    got = {r.k: r.n for r in df.groupBy("k").agg(distinct_estimate("u").alias("n")).collect()}
    assert got["a"] == 37.0 and got["b"] == 1.0


def test_heavy_hitters_find_the_frequent_terms(spark):
    rnd = random.Random(3)
    words = [f"w{int(rnd.paretovariate(1.2))}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(4)
    exact = {r.term: r.n for r in df.groupBy("term").agg(F.count("*").alias("n")).collect()}
    top = heavy_hitters(df, 5, capacity=50).collect()
    want = sorted(exact, key=lambda t: (-exact[t], t))[:5]
    assert [r.term for r in top] == want
    for r in top:
        assert exact[r.term] - 20000 / 50 <= r.cf_est <= exact[r.term]


def test_count_min_never_undercounts(spark):
    rows = [(f"t{i % 300}",) for i in range(5000)]
    df = spark.createDataFrame(rows, "term string")
    exact = {r.term: r.n for r in df.groupBy("term").agg(F.count("*").alias("n")).collect()}
    est = {r.term: r.est for r in count_min_frequency(df, width=64, depth=3).collect()}
    assert set(est) == set(exact)
    assert all(est[t] >= exact[t] for t in exact)


def test_quantiles_come_from_the_data(spark):
    vals = list(range(1000)) + [5000]
    df = spark.createDataFrame([(v,) for v in vals], "n long")
    got = {r.q: r.value for r in approx_quantiles(df, "n", [0.5, 0.9]).collect()}
    assert abs(got[0.5] - 500) <= 11 and abs(got[0.9] - 900) <= 11
