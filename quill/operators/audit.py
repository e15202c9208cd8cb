"""Whether a stored index still fits the files, judged document by document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_digests(postings: DataFrame) -> DataFrame:
    """``(doc, hits, digest)``: a digest of each document's postings that doesn't depend on their order.

    Sums of two hashes of each posting; repeated postings count as often as they occur.
    """
    marks = [F.sum(F.xxhash64(F.lit(i), "term", "line_no", "pos").cast("decimal(38,0)")) for i in range(2)]
    return postings.groupBy("doc").agg(F.count("*").alias("hits"), F.struct(*marks).alias("digest"))


def index_differences(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``(doc, status, stored_hits, current_hits)`` of the documents whose postings differ.

    Both sides are ``(term, doc, line_no, pos)``. Only one small row per document is
    compared. A document is ``missing`` from the stored side, ``orphaned`` if only
    the stored side has it, and ``outdated`` otherwise.
    """
    old = document_digests(stored).select("doc", F.col("hits").alias("stored_hits"), F.col("digest").alias("old"))
    new = document_digests(current).select("doc", F.col("hits").alias("current_hits"), F.col("digest").alias("new"))
    status = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "orphaned").otherwise("outdated")
    both = old.join(new, "doc", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("doc", status.alias("status"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_hits", "current_hits")))
