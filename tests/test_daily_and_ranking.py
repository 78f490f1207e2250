"""Daily merges against full rebuilds, global ranks, and random-walk ranks."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from rankkit.operators import daily_merge, graph, pagerank, random_walks
from rankkit.operators.comments import latest_versions
from rankkit.operators.random_walks import walk_ranks
from rankkit.operators.ranking import global_rank, top_k_per_group
from rankkit.operators.term_snapshot import TermSnapshot
from rankkit.operators.tfidf import document_frequency, term_frequency, tfidf
from rankkit.operators.tokens import count_terms, remove_stopwords, tokenize
from rankkit.sources import parts
from rankkit.sources.parts import PartedTable

SCHEMA = ("comment_id long, update_ts timestamp, received_ts timestamp, comment_body string")
D = dt.datetime(2026, 4, 1, 8)
H = dt.timedelta(hours=1)

# Made-up feed over four days: a repeat, two edits, an old version arriving late.
ROWS = [
    (1, D, D + H, "red fox"), (2, D, D + H, "blue sky"), (1, D, D + 2 * H, "red fox"),
    (3, D + 24 * H, D + 25 * H, "green red"), (1, D + 30 * H, D + 31 * H, "red dog dog"),
    (2, D - 10 * H, D + 49 * H, "stale blue"), (4, D + 50 * H, D + 50 * H, None),
    (3, D + 70 * H, D + 73 * H, "green"),
]


def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def merged(spark, df, work, last=None, part_keys=2):
    """The table after the days up to ``last`` have arrived."""
    df = df if last is None else df.where(F.to_date("received_ts") <= F.lit(last))
    start = F.lit(D + 24 * H)
    initial = latest_versions(df.where(F.col("received_ts") < start))
    later = df.where(F.col("received_ts") >= start)
    return as_set(daily_merge.merge_daily(spark, initial, later, work, part_keys=part_keys))


def test_merge_follows_a_growing_feed(spark, tmp_path):
    df, work = rows(spark), str(tmp_path / "merge")
    early = dt.date(2026, 4, 2)
    assert merged(spark, df, work, early) == as_set(latest_versions(df.where(F.to_date("received_ts") <= F.lit(early))))
    assert merged(spark, df, work) == as_set(latest_versions(df))
    assert merged(spark, df, work) == as_set(latest_versions(df))
    target = PartedTable(spark, f"{work}/target", "comment_id", 2)
    assert (target.version, target.day) == (4, dt.date(2026, 4, 4))


def test_a_stop_while_a_part_is_written_loses_nothing(spark, tmp_path, monkeypatch):
    df, work = rows(spark), str(tmp_path / "merge")
    early = dt.date(2026, 4, 2)
    before = merged(spark, df, work, early)
    target = PartedTable(spark, f"{work}/target", "comment_id", 2)
    # Half of the next version is there, but it was never listed.
    target.read([0]).withColumn("_part", F.lit(0)).write.partitionBy("_part").parquet(f"{work}/target/data/3")
    assert as_set(target.read()) == before
    assert merged(spark, df, work) == as_set(latest_versions(df))


def test_incremental_term_stats_equal_rebuild(spark, tmp_path):
    df = rows(spark)
    stop = spark.createDataFrame([("the",)], "term string")

    def doc_terms(batch):
        return remove_stopwords(tokenize(batch, "comment_id", "comment_body"), stop) \
            .select("comment_id", "term")

    work = str(tmp_path / "stats")
    daily_merge.apply_term_batches(spark, df, doc_terms, work)
    tf, dfreq, size = daily_merge.current_term_stats(spark, work)
    got = tfidf(tf, dfreq, size.select("n_docs").scalar())
    cur = latest_versions(df)
    tf2 = term_frequency(doc_terms(cur), "comment_id").withColumnRenamed("comment_id", "doc_id")
    want = tfidf(tf2, document_frequency(tf2), cur.agg(F.count("*")).scalar())
    rounded = [F.col(c) for c in ["doc_id", "term", "tf", "df"]] + [F.round("weight", 9)]
    assert as_set(got.select(*rounded)) == as_set(want.select(*rounded))


def test_term_stats_of_a_middle_day_and_resume(spark, tmp_path):
    df = rows(spark)
    days = [r[0] for r in df.select(F.to_date("received_ts")).distinct().orderBy(F.to_date("received_ts")).collect()]
    middle = days[len(days) // 2]

    def doc_terms(batch):
        return tokenize(batch, "comment_id", "comment_body").select("comment_id", "term")

    def counts(source):
        tf = term_frequency(doc_terms(latest_versions(source)), "comment_id")
        return as_set(document_frequency(tf, "comment_id"))

    work = str(tmp_path / "stats")
    early = df.where(F.to_date("received_ts") <= F.lit(middle))
    daily_merge.apply_term_batches(spark, early, doc_terms, work)
    assert as_set(daily_merge.current_term_stats(spark, work)[1]) == counts(early)
    daily_merge.apply_term_batches(spark, df, doc_terms, work)
    assert as_set(daily_merge.current_term_stats(spark, work)[1]) == counts(df)


def test_global_rank_is_gap_free_and_ordered(spark):
    data = [(f"t{i}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(data, "term string, cf long")
    ranked = global_rank(df, [F.col("cf").desc(), F.col("term")], "r", num_partitions=5)
    got = {r.term: r.r for r in ranked.collect()}
    want = sorted(data, key=lambda x: (-x[1], x[0]))
    assert [got[t] for t, _ in want] == list(range(1, 501))


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(20)] + [("b", 1)], "g string, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 3)
    assert sorted((r.g, r.rank, r.v) for r in got.collect()) == [
        ("a", 1, 19), ("a", 2, 18), ("a", 3, 17), ("b", 1, 1)]


def test_random_walk_ranks_approach_the_fixed_point(spark, tmp_path):
    lines = ["1 1.0 2 3", "2 1.0 3", "3 1.0 1", "4 1.0 3", "5 1.0"]
    from rankkit.sources.adjacency import parse_adjacency
    adj = parse_adjacency(spark.createDataFrame([(x,) for x in lines], "line string"))
    edges = graph.graph_edges(adj)
    nodes = graph.graph_nodes(edges, adj).withColumnRenamed("page_id", "id")
    exact = pagerank.iterate(spark, edges, nodes.withColumn("rank", F.lit(1.0)),
                             str(tmp_path / "exact"), tol=1e-9, max_rounds=100)
    est = walk_ranks(spark, edges, nodes, str(tmp_path / "walks"), walkers_per_page=2000)
    want = {r.id: r.rank for r in exact.ranks.collect()}
    got = {r.id: r.rank_est for r in est.collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 0.05 * want[k] + 0.01, (k, got[k], want[k])


def test_walkers_are_stored_as_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(random_walks, "LINKS_PER_ROW", 3)
    monkeypatch.setattr(random_walks, "WALKERS_AT_ONCE", 100)
    pairs = [(0, d) for d in range(1, 9)] + [(0, 1)] + [(s, 0) for s in range(1, 8)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    est = {r.id: r.rank_est for r in walk_ranks(spark, edges, spark.range(9), str(tmp_path), walkers_per_page=3000).collect()}
    rank = dict.fromkeys(range(9), 1.0)
    for _ in range(200):
        rank = {p: 0.15 + 0.85 * sum(rank[s] / (9 if s == 0 else 1) for s, d in pairs if d == p) for p in rank}
    assert all(abs(est[p] - rank[p]) <= 0.05 * rank[p] for p in rank)
    stored = spark.read.parquet(f"{tmp_path}/blocks")
    assert stored.groupBy("block", "id").count().where("count > 1").isEmpty()


def test_snapshot_equals_current_comments_whenever_it_is_folded(spark, tmp_path):
    df = rows(spark)

    def doc_terms(batch):
        return tokenize(batch, "comment_id", "comment_body").select("comment_id", "term")

    def contents(snapshot):
        return {r.comment_id: (r.update_ts, r.terms) for r in snapshot.rows().collect()}

    want = {1: (D + 30 * H, {"red": 1, "dog": 2}), 2: (D, {"blue": 1, "sky": 1}), 3: (D + 70 * H, {"green": 1}),
            4: (D + 50 * H, {})}
    work = str(tmp_path / "daily")
    snapshot = TermSnapshot(spark, work, part_keys=2)
    assert contents(snapshot) == {}
    for day in range(1, 5):
        arrived = df.where(F.to_date("received_ts") <= F.lit(dt.date(2026, 4, day)))
        daily_merge.apply_term_batches(spark, arrived, doc_terms, work, stored=snapshot.lookup if day > 1 else None)
        snapshot.fold()
        snapshot.fold()
    assert contents(snapshot) == want and snapshot.day == dt.date(2026, 4, 4)
    frequency, n_docs = snapshot.totals()
    counts = {"red": 1, "dog": 1, "blue": 1, "sky": 1, "green": 1}
    assert as_set(frequency) == set(counts.items()) and n_docs == 4

    work = str(tmp_path / "at-once")
    daily_merge.apply_term_batches(spark, df, doc_terms, work)
    snapshot = TermSnapshot(spark, work)
    snapshot.fold(dt.date(2026, 4, 2))
    assert snapshot.rows().count() == 3
    snapshot.fold()
    assert contents(snapshot) == want and as_set(snapshot.totals()[0]) == set(counts.items())


def test_a_day_is_added_without_writing_its_parts_again(spark, tmp_path, monkeypatch):
    df, work = rows(spark), str(tmp_path / "merge")
    assert merged(spark, df, work, part_keys=100) == as_set(latest_versions(df))
    # The second version holds what came on the second day: comments 1 and 3.
    assert {r.comment_id for r in spark.read.parquet(f"{work}/target/data/2").collect()} == {1, 3}
    monkeypatch.setattr(parts, "MOST_ADDITIONS", 1)
    work = str(tmp_path / "folded")
    assert merged(spark, df, work, part_keys=100) == as_set(latest_versions(df))
    target = PartedTable(spark, f"{work}/target", "comment_id", 100)
    assert target.version > 4 and len(target.versions[0]) == 2


def test_term_stats_take_counted_terms(spark, tmp_path):
    df = rows(spark)

    def counted(batch):
        return count_terms(batch, "comment_id", "comment_body")

    daily_merge.apply_term_batches(spark, df, counted, str(tmp_path))
    tf, _, size = daily_merge.current_term_stats(spark, str(tmp_path))
    assert as_set(tf) == as_set(counted(latest_versions(df))) and size.first()[0] == 4
