"""Reply threads of any depth, by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.sources import store


def reply_threads(spark: SparkSession, replies: DataFrame, work: str) -> DataFrame:
    """``(id, root, depth, n_replies, n_below)`` for ``replies (id, parent)``.

    A row has no parent if ``parent`` is null, 0 or no id. Rows on a circle of
    parents, or leading to one, have null ``root``, ``depth`` and ``n_below``.

    After round k each row knows its ancestor 2^k steps up and the rows fewer than
    2^k steps below it, so a thread of depth d takes log2(d) rounds. Every round
    closes the rows 2^k steps from their root and, if deeper ones exist, some of
    them too: a round that closes none leaves only circles. Rounds are stored in
    ``work``, and only rows still open look up their ancestor.
    """
    store.write_table(replies.select("id", "parent"), work, "replies")
    replies = store.read_table(spark, work, "replies")
    linked = (replies.where("parent <> 0")
              .join(replies.select(F.col("id").alias("parent")), "parent", "left_semi").select("id", "parent"))
    counts = linked.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_replies"))
    top = F.col("parent").isNull()
    state = (replies.select("id").join(linked, "id", "left").join(counts, "id", "left")
             .select("id", F.col("parent").alias("up"), F.when(top, F.col("id")).alias("root"),
                     F.when(top, 0).alias("depth"), F.coalesce("n_replies", F.lit(0)).alias("n_replies"),
                     F.lit(1).cast("long").alias("size")))
    before, step = None, 1
    while True:
        store.write_table(state, work, f"steps={step}")
        state = store.read_table(spark, work, f"steps={step}")
        still_open = state.where("up is not null")
        n_open = still_open.count()
        if n_open in (0, before):
            below = F.when(F.col("up").isNull(), F.col("size") - 1)
            return state.select("id", "root", F.col("depth").cast("int"), "n_replies", below.alias("n_below"))
        gained = still_open.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_gained"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("root").alias("_root"),
                             F.col("depth").alias("_depth"))
        moved = still_open.join(above, "up").select(
            "id", F.col("_up").alias("up"), F.col("_root").alias("root"), (F.col("_depth") + step).alias("depth"),
            "n_replies", "size")
        state = (state.where("up is null").unionByName(moved).join(gained, "id", "left")
                 .withColumn("size", F.col("size") + F.coalesce("_gained", F.lit(0))).drop("_gained"))
        before, step = n_open, step * 2
