"""Lexicon ranking: how often documents use the words of a lexicon.

A document's score is the sum, over its index rows, of the term's hit count
times the number of lexicon entries equal to the term (exact comparison; an
entry listed twice counts twice). Documents with index rows but no lexicon word
score 0; documents without index rows are absent.

The lexicon side is a per-term count, joined on ``term``. Spark plans that join
as a broadcast only when its size estimate is under the broadcast threshold
(and re-checks the real size at run time with adaptive execution); a lexicon
too large to broadcast is joined with a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.sources.lexicon import lexicon_weights


def lexicon_hits(freqs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(term, doc, n)``: each frequency ``tf`` weighted by its lexicon entries."""
    weights = lexicon_weights(lexicon)
    return freqs.join(weights, "term", "left").select(
        "term", "doc", (F.col("tf") * F.coalesce("weight", F.lit(0))).cast("long").alias("n")
    )


def document_scores(freqs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(doc, score)`` for every document of ``freqs`` (``term, doc, tf``).

    ``freqs`` may be postings with ``tf = 1`` per row: the weight join then runs
    on the postings stream and a single aggregation by ``doc`` (partially
    aggregated in each task) gives the scores, with no shuffle of postings.
    """
    return lexicon_hits(freqs, lexicon).groupBy("doc").agg(F.sum("n").cast("long").alias("score"))


def postings_frequencies(postings: DataFrame) -> DataFrame:
    """Postings as unit frequencies ``(term, doc, tf=1)``."""
    return postings.select("term", "doc", F.lit(1).alias("tf"))


def order_ranking(scores: DataFrame) -> DataFrame:
    """Scores ordered by score descending, then document (code point order)."""
    return scores.orderBy(F.desc("score"), F.asc("doc"))


def ranking_top_k(scores: DataFrame, k: int) -> DataFrame:
    """The first ``k`` documents of the ranking, with their rank from 1.

    ``limit`` after ``orderBy`` plans as a per-task top-k and a merge of k rows
    per task; only those rows are numbered.
    """
    top = order_ranking(scores).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("score"), F.asc("doc"))).cast("int").alias("rank"),
        "doc",
        "score",
    )


def lexicon_coverage(lexicon: DataFrame, freqs: DataFrame) -> DataFrame:
    """Per distinct lexicon term: entries listing it, documents and hits matching it."""
    weights = lexicon_weights(lexicon).withColumnRenamed("weight", "entries")
    used = (
        freqs.join(weights.select("term"), "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("docs"), F.sum("tf").cast("long").alias("occurrences"))
    )
    return weights.join(used, "term", "left").select(
        "term",
        F.col("entries").cast("long").alias("entries"),
        F.coalesce("docs", F.lit(0)).cast("long").alias("docs"),
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
    )


def score_quantiles(scores: DataFrame, quantiles: list[float], accuracy: int = 10000) -> DataFrame:
    """``(q, score)``: approximate quantiles of the scores.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    at most ``1 / accuracy`` of the number of scores, and each result is a score
    that occurs in the data.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return scores.agg(F.percentile_approx("score", qs, accuracy).alias("v")).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("score")))
    ).select(F.col("q").cast("double"), F.col("score").cast("long"))
