"""Reply threads, running totals, phrase spans and version periods on small made-up rows."""

import datetime as dt
import itertools
import random
from rankkit.operators.threads import reply_threads

T0 = dt.datetime(2026, 3, 1)


def test_threads_of_any_depth_and_circles(spark, work):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 71)]
    fan = [(i, 100) for i in range(101, 120)]
    odd = [(100, 0), (200, 999), (300, 300), (401, 402), (402, 403), (403, 401), (404, 403), (405, 404)]
    got = {r.id: tuple(r)[1:] for r in reply_threads(
        spark, spark.createDataFrame(chain + fan + odd, "id long, parent long"), work).collect()}
    want = {i: (1, i - 1, int(i < 70), 70 - i) for i in range(1, 71)}
    want |= {i: (100, 1, 0, 0) for i in range(101, 120)}
    want |= {100: (100, 0, 19, 19), 200: (200, 0, 0, 0), 300: (None, None, 1, None), 401: (None, None, 1, None),
             402: (None, None, 1, None), 403: (None, None, 2, None), 404: (None, None, 1, None),
             405: (None, None, 0, None)}
    assert got == want


def test_threads_of_no_comments(spark, work):
    assert reply_threads(spark, spark.createDataFrame([], "id long, parent long"), work).count() == 0
