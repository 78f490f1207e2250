"""Jobs over the reader-comment feed: tokens, term statistics, the search
index and searches against it.

Every job starts from the current comments: one row per ``comment_id``, the
version with the greatest ``update_ts``. Each function takes a session and
the folder holding the tables and returns a lazy DataFrame; jobs that store
tables write them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.functions.text import terms
from rankkit.operators import daily_merge
from rankkit.operators.broadcast import broadcast_if_small
from rankkit.operators.comments import dealt_by_key, latest_versions
from rankkit.operators.duplicates import exact_duplicates
from rankkit.operators.segment import segment_tokens
from rankkit.operators.ranking import global_rank
from rankkit.operators.search import query_terms as _query_terms
from rankkit.operators.search import search_sentences
from rankkit.operators.search import search_word as _search_word
from rankkit.operators.term_snapshot import TermSnapshot
from rankkit.operators.tfidf import (collection_frequency, doc_vectors, document_frequency,
                                     formatted_entries, scalar_count, term_frequency, tfidf)
from rankkit.operators.tokens import count_terms, remove_stopwords, term_arrays, tokenize
from rankkit.session import run_dir, use_utc
from rankkit.sources import store
from rankkit.sources.tables import dictionary_words, stop_list, table

#: The word ranked by :func:`search_word`; it occurs in the comment corpus.
SEARCH_WORD = "veltrano"


def comments(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "comments")


def stop_words(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned stop list ``(term)``."""
    return stop_list(table(spark, base, "stop_words"))


def current_comments(spark: SparkSession, base: str) -> DataFrame:
    """One current row per comment, all columns as stored."""
    return latest_versions(dealt_by_key(comments(spark, base)))


def comment_tokens(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, pos, term)``: every term occurrence, stop words kept."""
    docs = current_comments(spark, base).select("comment_id", "comment_body")
    return tokenize(docs, "comment_id", "comment_body")


def content_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Comment tokens without stop words, positions unchanged."""
    return remove_stopwords(comment_tokens(spark, base), stop_words(spark, base))


def comment_term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, term, tf)`` over non-stop terms of current comments."""
    docs = current_comments(spark, base).select("comment_id", "comment_body")
    return remove_stopwords(count_terms(docs, "comment_id", "comment_body"), stop_words(spark, base))


def comment_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df)``: current comments holding each non-stop term."""
    return document_frequency(comment_term_frequency(spark, base), "comment_id")


def comment_index(spark: SparkSession, base: str, integer_ratio: bool = False,
                  word: str | None = None) -> DataFrame:
    """``(doc_id, term, tf, df, weight)`` for current comments.

    ``n_docs`` counts every current comment, empty and stop-word-only ones
    included. With ``word`` only its terms are counted and weighted. The whole
    index stores its term counts first, so that the document frequencies come
    from them and not from tokenizing every comment again; a vocabulary of usual
    size then meets the counts where they are.
    """
    current = current_comments(spark, base).select("comment_id", "comment_body")
    tf = count_terms(current, "comment_id", "comment_body")
    if word is not None:
        tf = tf.where(F.array_contains(terms(F.lit(word)), F.col("term")))
    tf = remove_stopwords(tf, stop_words(spark, base)).withColumnRenamed("comment_id", "doc_id")
    df = document_frequency(tf)
    if word is None:
        stats = run_dir(spark, "term_counts")
        store.write_term_stats(stats, tf=tf)
        tf, = store.read_term_stats(spark, stats, "term_counts")
        store.write_term_stats(stats, df=document_frequency(tf))
        df = broadcast_if_small(*store.read_term_stats(spark, stats, "document_frequency"))
    return tfidf(tf, df, scalar_count(current), integer_ratio=integer_ratio)


def comment_tfidf_integer_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Comment weights with ``n_docs / df`` truncated to an integer."""
    return comment_index(spark, base, integer_ratio=True)


def comment_vectors(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, weights map<term, weight>)`` per comment with terms."""
    return doc_vectors(comment_index(spark, base).withColumnRenamed("doc_id", "comment_id"),
                       "comment_id")


def formatted_weights(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, term, entry)`` with ``entry = term_weight`` for export."""
    return formatted_entries(comment_index(spark, base).withColumnRenamed("doc_id", "comment_id"),
                             "comment_id")


def build_search_index(spark: SparkSession, base: str, index_dir: str) -> DataFrame:
    """Build the comment index and store it with its corpus size in ``index_dir``.

    A rebuild replaces the stored index whole. Returns the stored index.
    """
    current = current_comments(spark, base).select("comment_id")
    size = current.agg(F.count(F.lit(1)).alias("n_docs"))
    store.write_index(comment_index(spark, base), size, index_dir)
    return store.read_index(spark, index_dir)[0]


def search_index_build(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the comment search index; returns the stored rows."""
    return build_search_index(spark, base, run_dir(spark, "search_index"))


def query_terms(spark: SparkSession, base: str) -> DataFrame:
    """``(query_id, term, first_pos)`` of the logged searches."""
    return _query_terms(table(spark, base, "search_queries"), stop_words(spark, base))


def search_stored_index(spark: SparkSession, base: str, index_dir: str, k: int = 10) -> DataFrame:
    """Answer the logged searches from an index stored in ``index_dir``."""
    index, _size = store.read_index(spark, index_dir)
    return search_sentences(index, query_terms(spark, base), k)


def comment_search_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the index, rank comments for every logged search and store the
    ten best per query; returns the stored results."""
    work = run_dir(spark, "comment_search")
    build_search_index(spark, base, f"{work}/index")
    results = search_stored_index(spark, base, f"{work}/index")
    store.write_table(results, work, "results")
    return store.read_table(spark, work, "results", "search results")


def search_from_stored_index(spark: SparkSession, base: str) -> DataFrame:
    """Answer the logged searches from an index written by an earlier run."""
    index_dir = f"{run_dir(spark, 'stored_index')}/index"
    build_search_index(spark, base, index_dir)
    return search_stored_index(spark, base, index_dir)


def search_word(spark: SparkSession, base: str, word: str = SEARCH_WORD) -> DataFrame:
    """``(position, comment_id, score)``: the ten comments weighting ``word`` most."""
    index = comment_index(spark, base, word=word).withColumnRenamed("doc_id", "comment_id")
    one = spark.createDataFrame([(word,)], "word string")
    return _search_word(index, one, stop_words(spark, base), doc_col="comment_id")


def unmatched_queries(spark: SparkSession, base: str) -> DataFrame:
    """``(query_id, reason)`` for logged searches with no result.

    ``empty``: no terms at all; ``stop_words_only``: only stop words;
    ``no_match``: non-stop terms, none of them in any current comment.
    """
    queries = (table(spark, base, "search_queries").select("query_id", "query_text")
               .dropDuplicates(["query_id"]))
    stop = stop_words(spark, base)
    qtoks = tokenize(queries, "query_id", "query_text")
    content = remove_stopwords(qtoks, stop)
    vocab = comment_document_frequency(spark, base).select("term")
    per_query = queries.select("query_id").join(
        qtoks.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms")), "query_id", "left"
    ).join(
        content.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_content")), "query_id", "left"
    ).join(
        content.join(vocab, "term", "left_semi").select("query_id").distinct()
        .withColumn("matched", F.lit(True)), "query_id", "left")
    reason = (F.when(F.coalesce("n_terms", F.lit(0)) == 0, "empty")
              .when(F.coalesce("n_content", F.lit(0)) == 0, "stop_words_only")
              .when(F.col("matched").isNull(), "no_match"))
    return (per_query.select("query_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def corpus_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row: documents, empty documents, tokens, content tokens, distinct
    non-stop terms and terms occurring once."""
    docs = term_arrays(current_comments(spark, base), "comment_id", "comment_body")
    doc_stats = docs.agg(F.count(F.lit(1)).alias("n_docs"),
                         F.count_if(F.size("terms") == 0).alias("n_empty_docs"),
                         F.sum(F.size("terms")).cast("bigint").alias("n_tokens"))
    toks = docs.select("comment_id", F.explode("terms").alias("term"))
    content = remove_stopwords(toks, stop_words(spark, base))
    cf = content.groupBy("term").agg(F.count(F.lit(1)).alias("cf"))
    term_stats = cf.agg(F.coalesce(F.sum("cf"), F.lit(0)).cast("bigint").alias("n_content_tokens"),
                        F.count(F.lit(1)).alias("n_terms"),
                        F.count_if(F.col("cf") == 1).alias("n_singletons"))
    packed = term_stats.select(F.struct("*").alias("s")).scalar()
    return doc_stats.select(
        "n_docs", "n_empty_docs", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        packed["n_content_tokens"].alias("n_content_tokens"),
        packed["n_terms"].alias("n_terms"), packed["n_singletons"].alias("n_singletons"))


def term_collection_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``(term, cf, df, cf_rank)``: every non-stop term ranked by occurrences."""
    stats = collection_frequency(comment_term_frequency(spark, base))
    ranked = global_rank(stats, [F.col("cf").desc(), F.col("term").asc()], "cf_rank")
    return ranked.select("term", "cf", "df", F.col("cf_rank").cast("bigint"))


def comment_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per article: current comments, mean and largest length in terms, and
    comments without terms."""
    docs = term_arrays(current_comments(spark, base), "comment_id", "comment_body",
                       keep=("article_id",))
    n = F.size("terms")
    return docs.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.avg(n).alias("avg_terms"),
        F.max(n).cast("bigint").alias("max_terms"),
        F.count_if(n == 0).alias("n_empty"))


def comment_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """One row per comment: its newest version, all columns as stored."""
    return current_comments(spark, base)


def stop_list_load(spark: SparkSession, base: str) -> DataFrame:
    """The clean, lower-case stop word set ``(term)``."""
    return stop_words(spark, base)


def dictionary_load(spark: SparkSession, base: str) -> DataFrame:
    """The clean segmentation dictionary ``(word, length)``."""
    return dictionary_words(table(spark, base, "dictionary"))


def exact_duplicate_comments(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, group_id, n_copies)`` for comments sharing a body up to
    case and spacing."""
    return exact_duplicates(current_comments(spark, base), "comment_id", "comment_body")


def segment_han_runs(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, pos, piece_no, piece)``: Han-script terms split into
    dictionary words, other terms whole."""
    return segment_tokens(comment_tokens(spark, base), dictionary_load(spark, base))


def segmented_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """The comment index built on segmented pieces, stop words removed after
    splitting."""
    current = current_comments(spark, base).select("comment_id", "comment_body")
    pieces = segment_tokens(tokenize(current, "comment_id", "comment_body"),
                            dictionary_load(spark, base))
    toks = remove_stopwords(pieces.select("comment_id", F.col("piece").alias("term")),
                            stop_words(spark, base))
    tf = term_frequency(toks, "comment_id").withColumnRenamed("comment_id", "doc_id")
    return tfidf(tf, document_frequency(tf), scalar_count(current))


#: Rows received before this instant form the initial current-comments table.
MERGE_START = "2026-04-01 00:00:00"


def merge_comments(spark: SparkSession, base: str, work: str) -> DataFrame:
    """Build the current-comments table under ``work`` and merge the later
    arrivals into it day by day; resumes after the last merged day."""
    use_utc(spark)
    rows = comments(spark, base)
    start = F.to_timestamp(F.lit(MERGE_START))
    initial = latest_versions(rows.where(F.col("received_ts") < start))
    return daily_merge.merge_daily(spark, initial, rows.where(F.col("received_ts") >= start),
                                   work)


def comment_merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The current-comments table after merging every daily batch."""
    return merge_comments(spark, base, run_dir(spark, "comment_merge"))


def apply_comment_days(spark: SparkSession, base: str, work: str, before: str | None = None,
                       stored=None) -> None:
    """Log the term statistics of all days of the comment feed that are not in ``work``
    yet, those ``before`` an instant only if one is given. ``stored`` is that of
    :func:`~rankkit.operators.daily_merge.apply_term_batches`."""
    use_utc(spark)
    stop = stop_words(spark, base)

    def doc_terms(batch: DataFrame) -> DataFrame:
        return remove_stopwords(count_terms(batch, "comment_id", "comment_body"), stop)

    rows = comments(spark, base).select("comment_id", "update_ts", "received_ts",
                                        "comment_body")
    if before is not None:
        rows = rows.where(F.col("received_ts") < F.to_timestamp(F.lit(before)))
    daily_merge.apply_term_batches(spark, rows, doc_terms, work, stored=stored)


def update_term_stats(spark: SparkSession, base: str, work: str) -> DataFrame:
    """Apply the comment feed day by day to term statistics stored under
    ``work`` and return the resulting index ``(doc_id, term, tf, df, weight)``."""
    apply_comment_days(spark, base, work)
    tf, df, size = daily_merge.current_term_stats(spark, work)
    return tfidf(tf, broadcast_if_small(df), size.select("n_docs").scalar())


def incremental_term_stats(spark: SparkSession, base: str) -> DataFrame:
    """The comment index kept by daily incremental updates."""
    return update_term_stats(spark, base, run_dir(spark, "incremental_term_stats"))


#: Days before this one are folded first, the later ones on top of them.
FOLD_BEFORE = "2026-04-01 00:00:00"


def fold_comment_days(spark: SparkSession, base: str, work: str, before: str | None = None) -> TermSnapshot:
    """Bring the snapshot of term statistics under ``work`` up to date with the comment
    feed. Of what is stored, only the current versions of new comments are read."""
    snapshot = TermSnapshot(spark, work)
    snapshot.fold()
    apply_comment_days(spark, base, work, before, snapshot.lookup if snapshot.day else None)
    snapshot.fold()
    return snapshot


def incremental_term_stats_compaction(spark: SparkSession, base: str) -> DataFrame:
    """``(comment_id, update_ts, terms)``: the terms of every current comment with their
    counts, from a snapshot that daily logs were folded into."""
    work = run_dir(spark, "term_snapshot")
    fold_comment_days(spark, base, work, FOLD_BEFORE)
    return fold_comment_days(spark, base, work).rows()
