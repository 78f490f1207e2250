"""Streaming jobs on comment files written by the test, with a restart."""

import datetime as dt

from pyspark.sql import functions as F

from rankkit.streaming import comment_stream as cs
from rankkit.streaming.visits import run_visits

SCHEMA = ("comment_id long, article_id string, user_id long, parent_id long, "
          "comment_type string, create_ts timestamp, update_ts timestamp, "
          "received_ts timestamp, comment_body string, recommendations int, "
          "editors_selection boolean")
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def row(cid, body, created_min, updated_min, received_min, article="a1"):
    m = dt.timedelta(minutes=1)
    return (cid, article, 7, None, "comment", T0 + created_min * m, T0 + updated_min * m,
            T0 + received_min * m, body, 0, False)


# Made-up comment feed in arrival order: repeats, an edit and a late arrival.
FIRST = [row(1, "alpha beta", 0, 0, 1), row(2, "beta gamma the", 5, 5, 6),
         row(1, "alpha beta", 0, 0, 2)]
SECOND = [row(1, "alpha delta", 0, 30, 31), row(3, "gamma", 10, 10, 500),
          row(2, "beta gamma the", 5, 5, 40), row(4, "beta", 70, 70, 71)]


def write(spark, folder, rows, name):
    """Add one parquet file of ``rows`` to the feed folder."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_dedup_survives_restart(spark, tmp_path):
    src, work = str(tmp_path / "feed"), str(tmp_path / "work")
    write(spark, src, FIRST, "part1")
    first = cs.run_dedup(spark, src, work).count()
    write(spark, src, SECOND, "part2")
    out = cs.run_dedup(spark, src, work)
    keys = [(r.comment_id, r.update_ts) for r in out.collect()]
    assert first == 2
    assert len(keys) == len(set(keys)) == 5


def test_hourly_counts_and_retracting_document_frequency(spark, tmp_path):
    src = str(tmp_path / "feed")
    write(spark, src, FIRST, "part1")
    write(spark, src, SECOND, "part2")
    stop = spark.createDataFrame([("the",)], "term string")
    stream = cs.comment_stream(spark, src, max_files_per_trigger=1)
    counts = cs.run_windowed(spark, cs.hourly_term_counts(stream, stop), ["term"], "n",
                             str(tmp_path / "hourly"))
    got = {(r.window_start.hour, r.term): r.n for r in counts.collect()}
    # comment 3 arrived too late and the edit of comment 1 is not a first version
    assert got == {(10, "alpha"): 1, (10, "beta"): 2, (10, "gamma"): 1, (11, "beta"): 1}
    df = cs.run_document_frequency(spark, src, stop, str(tmp_path / "df"))
    got_df = {r.term: r.df for r in df.collect()}
    assert got_df == {"alpha": 1, "delta": 1, "beta": 2, "gamma": 2}


def test_visits_stay_open_across_restarts(spark, tmp_path):
    src, work = str(tmp_path / "feed"), str(tmp_path / "work")

    def visits():
        return sorted(((r.visit_start - T0).seconds // 60, (r.visit_end - T0).seconds // 60, r.n_comments, r.n_articles)
                      for r in run_visits(spark, src, work, max_files_per_trigger=1).collect())

    write(spark, src, [row(1, "a", 0, 0, 1), row(2, "b", 60, 60, 61, "a2"), row(1, "a", 0, 0, 62)], "part1")
    assert visits() == [(0, 0, 1, 1), (60, 60, 1, 1)]
    # A comment that arrives late lies exactly 30 minutes from both visits and joins them.
    write(spark, src, [row(3, "c", 30, 30, 200), row(2, "b", 60, 60, 201, "a2"), row(4, "d", 91, 91, 202)], "part2")
    assert visits() == [(0, 60, 3, 2), (91, 91, 1, 1)]
    assert visits() == [(0, 60, 3, 2), (91, 91, 1, 1)]
    # By now the first two are complete.
    write(spark, src, [row(5, "e", 900, 900, 901)], "part3")
    assert visits() == [(0, 60, 3, 2), (91, 91, 1, 1), (900, 900, 1, 1)]


def test_newest_terms_keep_one_version_of_each_comment(spark):
    found = cs.newest_terms(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    assert {r.comment_id: sorted(r.terms) for r in found.collect()} == {
        1: ["alpha", "delta"], 2: ["beta", "gamma", "the"], 3: ["gamma"], 4: ["beta"]}


def test_document_frequency_takes_back_edited_terms_after_a_restart(spark, tmp_path):
    src, work = str(tmp_path / "feed"), str(tmp_path / "work")
    stop = spark.createDataFrame([("the",)], "term string")
    for part, want in ((FIRST, {"alpha": 1, "beta": 2, "gamma": 1}), (SECOND, {"alpha": 1, "delta": 1, "beta": 2, "gamma": 2})):
        write(spark, src, part, "part")
        assert {r.term: r.df for r in cs.run_document_frequency(spark, src, stop, work).collect()} == want
