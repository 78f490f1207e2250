"""Prepare a document corpus for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns the documents to keep. Stages are stored in between, so
a lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.llm import byte_bpe, queries
from rankkit.llm.decontamination import drop_leaks
from rankkit.llm.line_dedup import drop_common_lines
from rankkit.llm.near_duplicates import near_duplicates
from rankkit.llm.tables import ROW, row_key, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier marks."""
    scored = queries.toxicity_model(spark, sf_dir).score(docs, score_col="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, or
    any if none has one. Rows equal in id and text are one document."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW))
    kept = near_duplicates(spark, docs).groupBy("component_key").agg(first.alias("_first")).select("_first.*")
    return (docs.select("*", *row_key("doc_id", "text")).join(kept.select(*ROW), ROW, "left_semi")
            .dropDuplicates(ROW).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every remaining document."""
    return byte_bpe.encode(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the kept
    documents with their token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
