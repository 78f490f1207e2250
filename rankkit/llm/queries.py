"""Jobs over a folder of tables: each applies one operator to its whole table
and reduces the result to one checkable row per document, vector or match."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.llm import (byte_bpe, decontamination, html_text, line_dedup, near_duplicates, periodic_runs,
                         secrets, substring_dedup, token_archive, token_counts, toxicity, vector_dedup,
                         whitening)
from rankkit.session import run_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by id, on which nothing is fitted."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, fitted on the labelled documents not held out."""
    return toxicity.fit(_table(spark, tables, "documents"),
                        _table(spark, tables, "labels").where(~held_out()))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, percent of the item."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark")) \
        .select("doc_id", "item_id", "percent")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components: doc_id, n_shingles, component_id."""
    return near_duplicates.near_duplicates(spark, _table(spark, tables, "documents")) \
        .select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return toxicity_model(spark, tables).score(docs).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Length of every document: doc_id, n_bytes, n_tokens, over_limit."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")


def common_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without common lines: doc_id, n_lines, n_dropped, kept_sha256."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those
    spans, and all spans as kind:start:end."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"].isin(*secrets.FORMS))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(number_of(k).alias(f"n_{k}") for k in secrets.FORMS),
                        F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def vector_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate vectors: vec_id, n_links, component_id, kept."""
    return vector_dedup.near_duplicate_vectors(spark, _table(spark, tables, "embeddings"))


def archived_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a token-id archive and read it back: doc_id,
    start, n_tokens and a checksum of the ids. Id 2 ends each document."""
    path = run_dir(spark, "token-archive")
    token_archive.write_archive(_table(spark, tables, "documents"), path,
                                tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_archive.read_archive(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def repeated_string_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without repeated 400-byte strings: doc_id, n_bytes, n_removed,
    n_spans and a digest of the bytes that remain."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return substring_dedup.drop_repeated_strings(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables: str, components: int = 8) -> DataFrame:
    """Whitened components of every usable embedding: vec_id, component, n,
    deviation, whitened, explained, identity_error.

    Entries become whole numbers, in steps of 1/1024 and all positive, so that sums
    do not depend on the order of adding. ``deviation`` is the squared distance
    from the mean, times the squared number of vectors; null if over 63 bits.
    """
    vectors = _table(spark, tables, "embeddings").where(whitening.usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("double") + 100_000)
        .alias("embedding"))
    model = whitening.fit(vectors, components=components)

    def deviation(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.int64())
        apart = model.n * whitening.matrix(rows) - model.total
        exact = np.abs(apart).max(axis=1) < 2 ** 53
        exact &= (apart ** 2).sum(axis=1) < 2 ** 63 * (1 - 1e-9)
        squares = np.where(exact[:, None], apart, 0).astype(np.int64) ** 2
        return pa.array(squares.sum(axis=1), mask=~exact)

    return (whitening.whiten(vectors, model)
            .withColumn("deviation", F.arrow_udf(deviation, "long")("embedding"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened"))
            .select("vec_id", (F.col("_i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.get(F.lit(model.explained.tolist()).cast("array<double>"), "_i").alias("explained"),
                    F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = _table(spark, tables, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Passages that repeat themselves: doc_id, n_runs, the longest run (start,
    length, period, and its exponent in thousandths), a digest of all runs and one of
    the text that is left when each is cut to one period."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_top.start")).alias("start"),
        F.col("_top.length").alias("length"), (-F.col("_top.period")).alias("period"),
        F.expr("1000 * _top.length div -_top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
