"""Stored search indexes: versions and missing folders."""

import pytest
from pyspark.sql import functions as F

from rankkit.sources import store


def index_of(spark, *terms):
    return spark.createDataFrame([(t, 1, 0.5) for t in terms], "term string, doc_id long, weight double")


def size_of(spark, n):
    return spark.createDataFrame([(n,)], "n_docs long")


def test_rebuild_replaces_index_and_size_together(spark, tmp_path):
    base = str(tmp_path / "index")
    store.write_index(index_of(spark, "old"), size_of(spark, 1), base)
    store.write_index(index_of(spark, "new", "newer"), size_of(spark, 2), base)
    index, size = store.read_index(spark, base)
    assert sorted(r.term for r in index.collect()) == ["new", "newer"]
    assert size.first().n_docs == 2


def test_failed_rebuild_leaves_the_old_index(spark, tmp_path):
    base = str(tmp_path / "index")
    store.write_index(index_of(spark, "old"), size_of(spark, 1), base)
    broken = size_of(spark, 2).withColumn("n_docs", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        store.write_index(index_of(spark, "new"), broken, base)
    index, size = store.read_index(spark, base)
    assert [r.term for r in index.collect()] == ["old"]
    assert size.first().n_docs == 1


def test_missing_index_fails_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no stored search index"):
        store.read_index(spark, str(tmp_path / "none"))
