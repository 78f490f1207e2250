from rankkit.operators.comments import dealt_by_key, latest_versions
from rankkit.operators.duplicates import exact_duplicates
from rankkit.operators.segment import segment_terms
from rankkit.sources.tables import dictionary_words

WORDS = ["搜索", "搜索引擎", "引擎", "大数据", "数据"]


def pieces(spark, words, terms):
    d = dictionary_words(spark.createDataFrame([(w,) for w in words], "word string"))
    t = spark.createDataFrame([(x,) for x in terms], "term string")
    return {r.term: list(r.pieces) for r in segment_terms(t, d).collect()}


def test_longest_match_left_to_right(spark):
    got = pieces(spark, WORDS, ["大数据的搜索引擎", "plain", "数据搜", "x大y"])
    assert got["大数据的搜索引擎"] == ["大数据", "的", "搜索引擎"]
    assert got["plain"] == ["plain"]
    assert got["数据搜"] == ["数据", "搜"]
    assert got["x大y"] == ["x", "大", "y"]
    for term, parts in got.items():
        assert "".join(parts) == term


def test_empty_dictionary_splits_to_code_points(spark):
    got = pieces(spark, ["ab"], ["大数据"])
    assert got["大数据"] == ["大", "数", "据"]


def test_exact_duplicates_ignore_case_and_spacing(spark):
    # Made-up comment bodies: copies differing in case and white space.
    rows = [(1, "Hello  World"), (2, "hello world"), (3, " HELLO world\n"),
            (4, "other"), (5, None), (6, ""), (7, "   "), (8, "Other ")]
    df = spark.createDataFrame(rows, "comment_id long, comment_body string")
    got = sorted(tuple(r) for r in exact_duplicates(df, "comment_id", "comment_body").collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (8, 4, 2)]


def test_versions_are_dealt_over_as_many_tasks_as_their_number_asks_for(spark):
    rows = spark.range(4000).selectExpr("id % 2000 AS comment_id", "id AS update_ts")
    dealt = dealt_by_key(rows, task_rows=100)
    assert dealt.rdd.getNumPartitions() == 41 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    newest = latest_versions(dealt)
    assert newest.rdd.getNumPartitions() == 41
    assert {tuple(r) for r in newest.collect()} == {(i, i + 2000) for i in range(2000)}
    assert dealt_by_key(rows) is rows
