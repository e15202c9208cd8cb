"""Keeping a stored corpus, its standard index and its lexicon scores current.

A folder holds four Parquet tables, each with one subfolder for every batch of
change events; batch 0 holds the delivered files:

* ``versions``: every version of every path that the batch brought, deletions
  included, so a late event older than a deletion cannot bring a file back. They
  are split by document name, so a batch reads the texts of few parts only;
* ``index``: the standard index rows ``(term, doc, hits)`` of the documents that
  the batch touched, and of no others;
* ``scores``: their lexicon scores, when a lexicon is kept current too;
* ``docs``: the names of these documents, written last.

Rows of a document count only if they are of the newest batch that names it in
``docs``. So earlier rows are never rewritten, the index can be read while a
batch is being written, and a batch repeated after a failure replaces its own
unfinished subfolders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.text import base_name
from quill.operators import changes as CH
from quill.operators.index import build_index, index_frequencies
from quill.operators.ranking import document_scores
from quill.operators.text import standard_postings
from quill.sources.store import is_written

VERSIONS = "path string, text string, time timestamp, source int, event_id long, deleted boolean, doc string, batch int, part int"


def _save_versions(candidates: DataFrame, root: str, batch: int, parts: int) -> None:
    named = candidates.withColumn("doc", base_name(F.col("path")))
    split = named.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(parts)).cast("int"))
    split.write.mode("overwrite").partitionBy("part").parquet(f"{root}/versions/batch={batch}")


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(VERSIONS).parquet(f"{root}/versions")


def _save_documents(spark: SparkSession, root: str, batch: int, versions: DataFrame, lexicon: DataFrame | None) -> None:
    """Write the index rows and scores of the documents that ``versions`` holds in full, then their names."""
    corpus = CH.live_corpus(CH.merge_versions(versions))
    build_index(standard_postings(corpus)).write.mode("overwrite").parquet(f"{root}/index/batch={batch}")
    if lexicon is not None:
        index = spark.read.parquet(f"{root}/index/batch={batch}")
        document_scores(index_frequencies(index), lexicon).write.mode("overwrite").parquet(f"{root}/scores/batch={batch}")
    touched = _versions(spark, root).where(F.col("batch") == batch).select("doc").distinct()
    touched.write.mode("overwrite").parquet(f"{root}/docs/batch={batch}")


def initialize(spark: SparkSession, root: str, files: DataFrame, lexicon: DataFrame | None = None, parts: int = 64) -> bool:
    """Batch 0: versions, index (and scores) of the delivered files; False if ``root`` has them already.

    ``parts`` is the number of parts that versions are split into.
    """
    if is_written(spark, f"{root}/docs"):
        return False
    _save_versions(CH.merge_versions(CH.file_candidates(files)), root, 0, parts)
    _save_documents(spark, root, 0, _versions(spark, root).where("batch = 0"), lexicon)
    return True


def last_batch(spark: SparkSession, root: str) -> int:
    """Number of the newest batch that touched a document."""
    return spark.read.parquet(f"{root}/docs").agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]


def apply_changes(
    spark: SparkSession, root: str, batch: int, events: DataFrame, lexicon: DataFrame | None = None, parts: int = 64
) -> bool:
    """Apply change events as batch number ``batch``, from 1; ``parts`` is the number given to :func:`initialize`.

    Returns False when the batch was complete already (a replay).
    """
    if not spark.read.parquet(f"{root}/docs").where(F.col("batch") == batch).isEmpty():
        return False
    _save_versions(CH.event_candidates(events), root, batch, parts)
    versions = _versions(spark, root)
    touched = versions.where(F.col("batch") == batch).select("part", "doc").distinct()
    # Numbers of parts only, so there are never more than ``parts``.
    numbers = [r.part for r in touched.select("part").distinct().collect()]
    held = versions.where(F.col("part").isin(numbers)).join(touched, ["part", "doc"], "left_semi")
    _save_documents(spark, root, batch, held, lexicon)
    return True


def _current(spark: SparkSession, root: str, table: str) -> DataFrame:
    newest = spark.read.parquet(f"{root}/docs").groupBy("doc").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{root}/{table}").join(newest, ["doc", "batch"], "left_semi")


def current_index(spark: SparkSession, root: str) -> DataFrame:
    """The stored standard index ``(term, doc, hits)``."""
    return _current(spark, root, "index").select("term", "doc", "hits")


def current_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The stored corpus ``(path, doc, text, updated_at)``."""
    return CH.live_corpus(CH.merge_versions(_versions(spark, root)))


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """The stored lexicon scores ``(doc, score)``."""
    return _current(spark, root, "scores").select("doc", "score")
