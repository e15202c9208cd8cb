"""How relevant documents are to a query, and terms to a document, by how rare the terms are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def search_ranked(freqs: DataFrame, words: list[str], k: int, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``(rank, doc, score)``: the ``k`` documents with the highest BM25 scores for ``words``.

    ``freqs`` is ``(term, doc, tf)``. One aggregation by document gives its length
    and its hits of every query word, so nothing is joined but one row of totals.
    Scores are rounded to 6 decimals; equal ones go by document name.
    """
    words = sorted(set(words))
    hits = [F.sum(F.when(F.col("term") == F.lit(w), F.col("tf")).otherwise(0)).alias(f"tf{i}") for i, w in enumerate(words)]
    docs = freqs.groupBy("doc").agg(F.sum("tf").alias("length"), *hits)
    totals = docs.agg(
        F.count("*").alias("n"), F.avg("length").alias("average"), *(F.count_if(F.col(f"tf{i}") > 0).alias(f"df{i}") for i in range(len(words)))
    )
    scored = docs.where(F.greatest(*(F.col(f"tf{i}") for i in range(len(words))), F.lit(0), F.lit(0)) > 0).crossJoin(F.broadcast(totals))  # one row
    score = F.lit(0.0)
    for i in range(len(words)):
        rarity = F.log(1 + (F.col("n") - F.col(f"df{i}") + 0.5) / (F.col(f"df{i}") + 0.5))
        tf = F.col(f"tf{i}")
        score = score + rarity * (k1 + 1) * tf / (tf + k1 * (1 - b + b * F.col("length") / F.col("average")))
    order = [F.desc("score"), F.asc("doc")]
    best = scored.select("doc", F.round(score, 6).alias("score")).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "doc", "score")  # k rows


def document_keywords(freqs: DataFrame, k: int) -> DataFrame:
    """``(doc, rank, term, weight)``: the ``k`` terms of each document with the highest tf * ln(N / df), rounded to 6 decimals.

    Terms of weight 0 are left out; equal weights go by term.
    """
    spread = freqs.groupBy("term").agg(F.count("*").alias("df"))
    total = freqs.select("doc").distinct().agg(F.count("*").alias("n"))
    rarity = spread.crossJoin(F.broadcast(total)).select("term", F.log(F.col("n") / F.col("df")).alias("rarity"))  # one row
    weighted = freqs.join(rarity, "term").select("doc", "term", F.round(F.col("tf") * F.col("rarity"), 6).alias("weight")).where("weight > 0")
    order = Window.partitionBy("doc").orderBy(F.desc("weight"), "term")
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("doc", "rank", "term", "weight")
