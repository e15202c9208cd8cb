"""Corpus and index profiles: sizes, frequent terms, document statistics, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions import text as T


def top_terms(freqs: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, term, occurrences, df)``: the ``k`` terms with the most hits.

    Ties are broken by term in code point order. Per-term totals are partially
    aggregated in each task; the top-k is taken per task before the final merge.
    """
    per_term = freqs.groupBy("term").agg(
        F.sum("tf").cast("long").alias("occurrences"), F.count("*").alias("df")
    )
    order = [F.desc("occurrences"), F.asc("term")]
    top = per_term.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "term",
        "occurrences",
        F.col("df").cast("long").alias("df"),
    )


def text_counts(corpus: DataFrame) -> DataFrame:
    """Per corpus path: lines, tokens and postings of its text, without exploding.

    Tokens never span a line break (LF and CR are delimiters), so counting the
    tokens of the whole lower-cased text equals summing them over its lines.
    """
    lowered = F.lower("text")
    return corpus.select(
        "path",
        "doc",
        F.size(T.standard_lines(F.col("text"))).cast("long").alias("lines"),
        F.size(T.extract_all(lowered, T.STANDARD_TOKEN)).cast("long").alias("tokens"),
        F.size(T.standard_terms(lowered)).cast("long").alias("postings"),
        F.length("text").cast("long").alias("characters"),
    )


def document_terms(corpus: DataFrame) -> DataFrame:
    """Distinct ``(doc, term)`` pairs of the standard rules."""
    return corpus.select("doc", F.explode(T.standard_terms(F.lower("text"))).alias("term")).distinct()


def document_statistics(corpus: DataFrame) -> DataFrame:
    """Per document: files, lines, tokens, postings and distinct terms.

    Counts come from array sizes per file (no explode); distinct terms are
    counted from distinct ``(doc, term)`` pairs. Both aggregates are keyed by
    ``doc`` and share its partitioning, so their join adds no shuffle.
    """
    counts = text_counts(corpus).groupBy("doc").agg(
        F.count("*").alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("tokens").alias("tokens"),
        F.sum("postings").alias("postings"),
    )
    terms = document_terms(corpus).groupBy("doc").agg(F.count("*").alias("terms"))
    return counts.join(terms, "doc", "left").select(
        "doc",
        F.col("files").cast("long"),
        F.col("lines").cast("long"),
        F.col("tokens").cast("long"),
        F.col("postings").cast("long"),
        F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
    )


def base_name_collisions(corpus: DataFrame) -> DataFrame:
    """Documents formed by two or more paths: ``(doc, paths, n_paths)``."""
    return (
        corpus.groupBy("doc")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"), F.count("*").alias("n_paths"))
        .where(F.col("n_paths") >= 2)
        .select("doc", "paths", F.col("n_paths").cast("long"))
    )


def check_doc_names(corpus: DataFrame) -> DataFrame:
    """Documents whose names the text index formats cannot carry.

    Only offending names are grouped, so the shuffle carries few rows.
    """
    return (
        corpus.where(T.unwritable_name(F.col("doc")))
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"))
        .select("doc", T.name_problems(F.col("doc")).alias("problems"), "paths")
    )


def corpus_size_summary(spark: SparkSession, corpus: DataFrame, postings: DataFrame, compact_postings: DataFrame) -> DataFrame:
    """One row sizing the corpus and both indexes.

    Each figure is a scalar subquery; Spark merges subqueries over the same
    input into one job where it can.
    """
    counts = text_counts(corpus)
    index_rows = postings.select("term", "doc").distinct()
    figures = {
        "files": corpus.select(F.count("*")),
        "documents": corpus.select(F.count_distinct("doc")),
        "characters": counts.select(F.coalesce(F.sum("characters"), F.lit(0))),
        "lines": counts.select(F.coalesce(F.sum("lines"), F.lit(0))),
        "tokens": counts.select(F.coalesce(F.sum("tokens"), F.lit(0))),
        "postings": counts.select(F.coalesce(F.sum("postings"), F.lit(0))),
        "index_rows": index_rows.select(F.count("*")),
        "terms": postings.select("term").distinct().select(F.count("*")),
        "compact_postings": compact_postings.select(F.count("*")),
        "compact_terms": compact_postings.select("term").distinct().select(F.count("*")),
    }
    return spark.range(1).select(*[df.scalar().cast("long").alias(name) for name, df in figures.items()])


def approx_distinct_terms(postings: DataFrame, rsd: float = 0.004) -> DataFrame:
    """``terms``: HyperLogLog++ estimate of the number of distinct terms.

    Each task builds a sketch of its postings; only sketches are shuffled. With
    ``rsd=0.004`` the relative standard error is 0.4%, so the estimate is within
    2% of the exact count with overwhelming probability.
    """
    return postings.agg(F.approx_count_distinct("term", rsd).cast("double").alias("terms"))


def frequent_terms(freqs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``(term, df_estimate)`` for terms held by at least ``min_share`` of documents.

    Document frequencies are counted exactly from ``(term, doc)`` rows with a
    partially aggregated count per term; the document total is a scalar
    subquery.
    """
    n_docs = freqs.select(F.count_distinct("doc")).scalar()
    df = freqs.groupBy("term").agg(F.count("*").alias("df_estimate"))
    return df.where(F.col("df_estimate") >= F.lit(min_share) * n_docs).select(
        "term", F.col("df_estimate").cast("long")
    )
