from pyspark.sql import functions as F
from rankkit.functions.text import normalize_spacing, strip_controls, terms
from rankkit.operators.tokens import count_terms
from rankkit.sources.tables import dictionary_words, stop_list


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v"))).first()[0]


def test_terms_split_on_everything_but_letters_and_digits(spark):
    got = one(spark, terms, "Don't STOP—the 2nd café! 大数据的搜索 x́y e f")
    assert got == ["don", "t", "stop", "the", "2nd", "café", "大数据的搜索", "x", "y", "e", "f"]


def test_terms_of_null_and_empty_are_empty(spark):
    assert one(spark, terms, None) == []
    assert one(spark, terms, "  ,,; ") == []


def test_terms_ignore_case(spark):
    assert one(spark, terms, "ABC Def") == one(spark, terms, "abc dEF")


def test_strip_controls_removes_tabs_and_cr(spark):
    assert one(spark, strip_controls, "\t a b \r\n") == "a b"


def test_normalize_spacing(spark):
    assert one(spark, normalize_spacing, "  Hello  World\n") == "hello world"


def test_stop_list_cleaning(spark):
    rows = [("The",), (" AND ",), ("it\r",), ("",), ("  ",), ("the",)]
    got = sorted(r.term for r in stop_list(spark.createDataFrame(rows, "term string")).collect())
    assert got == ["and", "it", "the"]


def test_dictionary_cleaning(spark):
    rows = [("搜索",), (" 引擎",), ("搜索",), ("",), ("ab",)]
    got = sorted(tuple(r) for r in dictionary_words(
        spark.createDataFrame(rows, "word string")).collect())
    assert got == [("ab", 2), ("引擎", 2), ("搜索", 2)]


def test_terms_are_counted_within_a_row(spark):
    texts = spark.createDataFrame([(1, "Fox dog fox, FOX zebra"), (2, "one"), (3, ""), (4, None)], "id int, text string")
    got = {(r.id, r.term, r.tf) for r in count_terms(texts, "id", "text").collect()}
    assert got == {(1, "fox", 3), (1, "dog", 1), (1, "zebra", 1), (2, "one", 1)}
