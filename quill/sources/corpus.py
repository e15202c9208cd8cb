"""Corpus sources: delivered files as documents, and line records of large files.

A corpus is a DataFrame ``(path, doc, text, modified_at)`` with one current text
per path; ``doc`` is the base name of the path, so files that share a base name
form one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.text import base_name


def latest_versions(files: DataFrame) -> DataFrame:
    """Current version of every delivered path.

    For each path the row with the latest ``modified_at`` wins; rows sharing path
    and time are copies. A path whose latest row has no text (an unreadable
    file) is dropped: an older version never stands in.

    One shuffle on ``path``; partial aggregation removes copies before it, so a
    path delivered many times costs one row per input partition, not one per
    delivery.
    """
    latest = files.groupBy("path").agg(
        F.max_by(F.struct("text", "modified_at"), "modified_at").alias("v")
    )
    return latest.where(F.col("v.text").isNotNull()).select(
        "path",
        base_name(F.col("path")).alias("doc"),
        F.col("v.text").alias("text"),
        F.col("v.modified_at").alias("modified_at"),
    )


def latest_names(files: DataFrame) -> DataFrame:
    """``(path, doc)`` of the paths that :func:`latest_versions` keeps, without moving their texts."""
    latest = files.groupBy("path").agg(F.max_by(F.col("text").isNotNull(), "modified_at").alias("readable"))
    return latest.where("readable").select("path", base_name(F.col("path")).alias("doc"))


def read_corpus_files(spark: SparkSession, path_glob: str, full_path_names: bool = False) -> DataFrame:
    """Read every file under a glob as one document.

    Each file is one row (whole text); ``doc`` is its base name, or its full path
    when ``full_path_names`` is set. Files whose names start with ``_`` or ``.``
    are skipped by Spark's file listing, as are empty files. A file must fit in
    one task; use line records for larger ones.
    """
    raw = spark.read.text(path_glob, wholetext=True).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    # The metadata path is a URI: percent-encoded, with '+' left as is.
    path = F.url_decode(F.regexp_replace(F.regexp_replace("file_path", r"^file:", ""), r"\+", "%2B"))
    files = raw.select(path.alias("path"), "text", "modified_at")
    doc = F.col("path") if full_path_names else base_name(F.col("path"))
    return files.select("path", doc.alias("doc"), "text", "modified_at")


def distinct_records(lines: DataFrame) -> DataFrame:
    """Line records of large files, each ``(path, line_offset)`` once.

    Overlapping reads deliver some records twice; a pair always carries the same
    line. The shuffle is on ``(path, line_offset)``, so a file holding a large
    share of all records still spreads over every task.
    """
    return lines.dropDuplicates(["path", "line_offset"]).select(
        "path", base_name(F.col("path")).alias("doc"), "line_offset", "line"
    )


def read_record_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read files line by line as a splittable scan: ``(path, doc, line)``.

    Large files are split across tasks, each physical line (split at LF, CR or
    CRLF) being one row tagged with its file. Byte offsets are not available
    from this reader, so it feeds the compact index (whose line number is
    always 0); line records with offsets come from a line-record table.
    """
    raw = spark.read.text(path_glob).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
    path = F.url_decode(F.regexp_replace(F.regexp_replace("file_path", r"^file:", ""), r"\+", "%2B"))
    return raw.select(path.alias("path"), "line").select("path", base_name(F.col("path")).alias("doc"), "line")
