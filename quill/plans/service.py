"""Queries over the request log and the file change feed.

Each function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import changes as CH
from quill.operators import index as I
from quill.operators import phrase_sizes as PS
from quill.operators import requests as RQ
from quill.operators.text import standard_postings
from quill.plans.corpus import frequencies, postings
from quill.session import new_run_dir, shared_dir
from quill.sources.tables import read_table


def checked_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests with their validity and reason."""
    return RQ.validate_requests(read_table(spark, base_dir, "search_requests"))


def validate_search_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(request_id, op, valid, reason)`` per distinct request; invalid ones are written to ``quarantine`` under ``out_dir``."""
    out = out_dir or new_run_dir(spark, "validated-requests")
    checked = checked_requests(spark, base_dir)
    checked.where(~F.col("valid")).select("request_id", "op", "data", "reason").write.parquet(f"{out}/quarantine")
    return checked.select("request_id", "op", "valid", "reason")


def request_word_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid word lookup answered with its document and hit counts."""
    words = RQ.word_requests(checked_requests(spark, base_dir))
    return RQ.word_lookups(words, frequencies(spark, base_dir))


def request_phrase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid phrase search sized: matched terms, lines and result rows."""
    shared_dir(spark)
    phrases = RQ.phrase_requests(checked_requests(spark, base_dir))
    return PS.phrase_counts(phrases, PS.LineTerms(postings(spark, base_dir)))


def top_requested_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 words looked up most often."""
    return RQ.top_requested_words(checked_requests(spark, base_dir), 50)


def quarantine_file_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-feed events that cannot be applied, with the reason."""
    return CH.quarantine_events(read_table(spark, base_dir, "file_events"))


def merged_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus after the change feed: ``(path, doc, text, updated_at)``."""
    return CH.apply_events(read_table(spark, base_dir, "text_files"), read_table(spark, base_dir, "file_events"))


def apply_file_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the corpus and store it: ``(path, doc, text, updated_at)``.

    Under ``out_dir``, ``corpus`` gets the merged table, which is returned, and
    ``quarantine`` the events that cannot be applied.
    """
    out = out_dir or new_run_dir(spark, "merged-corpus")
    quarantine_file_events(spark, base_dir).write.parquet(f"{out}/quarantine")
    merged_corpus(spark, base_dir).write.parquet(f"{out}/corpus")
    return spark.read.parquet(f"{out}/corpus")


def refreshed_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard index of the corpus after the change feed, built in one pass."""
    return I.build_index(standard_postings(merged_corpus(spark, base_dir)))
