"""Small helpers shared by the document operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.session import run_dir


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, null as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so
    later steps neither recompute it nor depend on one executor's disk."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two hash columns that tell rows apart by id and text. Unlike generated
    row numbers they come out the same when a lost task runs again, and unlike
    the id alone they are never null. Rows equal in both have equal texts."""
    return [F.xxhash64(id_col, text_col).alias("_row_a"),
            F.xxhash64(text_col, F.lit(1), id_col).alias("_row_b")]


ROW = ["_row_a", "_row_b"]
