"""Bounded-memory estimates: distinct counts, heavy hitters, document
frequency upper bounds and quantiles.

Each estimator keeps a fixed-size summary per task and merges summaries,
so memory and shuffle volume do not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the HLL sketch's bucket count: about 0.8 % relative standard error.
HLL_LG_K = 14


def distinct_estimate(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct values (HLL sketch).

    Small groups are held as exact coupon lists inside the sketch, so their
    estimate rounds to the exact count.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("double")


# --- heavy hitters ---------------------------------------------------------------

#: Counters kept per task by the Misra-Gries summary. Each estimate is low by
#: at most (tokens seen) / MG_COUNTERS.
MG_COUNTERS = 4096


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's ``term`` column.

    Each Arrow batch is counted at once with pandas, merged into the
    summary, and the summary is cut back to ``capacity`` counters by
    subtracting the (capacity + 1)-th largest count (the mergeable form).
    """
    summary = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch["term"].value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    if len(summary):
        yield pd.DataFrame({"term": summary.index.astype(str), "count": summary.values})


def heavy_hitters(tokens: DataFrame, k: int, capacity: int = MG_COUNTERS) -> DataFrame:
    """``(term, cf_est)``: the ``k`` terms with the largest estimated counts.

    Every partition keeps at most ``capacity`` counters; only those
    summaries are shuffled and summed, then the top ``k`` are taken.
    """
    summaries = tokens.select("term").mapInPandas(
        lambda it: _misra_gries(it, capacity), "term string, count long")
    totals = summaries.groupBy("term").agg(F.sum("count").cast("double").alias("cf_est"))
    return totals.orderBy(F.col("cf_est").desc(), F.col("term")).limit(k)


# --- document frequency upper bounds ---------------------------------------------

#: Count-min sketch shape: DEPTH hash rows of WIDTH counters each.
CMS_DEPTH = 5
CMS_WIDTH = 1 << 17


def count_min_frequency(pairs: DataFrame, key: str = "term", depth: int = CMS_DEPTH,
                        width: int = CMS_WIDTH) -> DataFrame:
    """``(key, est)``: count-min estimates of how many rows hold each key.

    ``pairs`` has one row per counted occurrence (e.g. distinct document and
    term). The sketch is a ``depth x width`` table of counters built with
    partial aggregation; each key's estimate is its smallest counter, which
    never undercounts. The sketch has a fixed size, so it is broadcast.
    """
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")

    def bucket(row: Column) -> Column:
        return F.pmod(F.xxhash64(F.col(key), row), F.lit(width))

    cells = (pairs.select(key, rows)
             .select("_row", bucket(F.col("_row")).alias("_bucket"))
             .groupBy("_row", "_bucket").agg(F.count(F.lit(1)).alias("_c")))
    keys = pairs.select(key).distinct()
    probes = keys.select(key, rows).select(key, "_row", bucket(F.col("_row")).alias("_bucket"))
    return (probes.join(F.broadcast(cells), ["_row", "_bucket"])
            .groupBy(key).agg(F.min("_c").alias("est")))


# --- quantiles -------------------------------------------------------------------

#: Relative rank error of the quantile summary is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(values: DataFrame, column: str, qs: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, value)``: values from the data whose rank is within
    ``1 / accuracy`` of each ``q`` (Greenwald-Khanna summaries merged
    across tasks)."""
    probs = F.array(*[F.lit(float(q)) for q in qs])
    est = values.agg(F.percentile_approx(column, probs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        probs[F.col("_i")].alias("q"), "value")
