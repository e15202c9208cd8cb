"""Explicit schemas of the service's raw tables and a reader for them.

Tables are read with a declared schema (no inference), so a changed or
corrupted file fails loudly instead of silently changing column types, and
Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # Delivered text files: one row per delivered version of a file.
    "text_files": _schema(
        ("path", StringType()),
        ("text", StringType()),
        ("size_bytes", LongType()),
        ("modified_at", TimestampType()),
    ),
    # Line records of large files, as a splittable line reader returns them.
    "text_lines": _schema(
        ("path", StringType()),
        ("line_offset", LongType()),
        ("line", StringType()),
    ),
    # A word-list CSV, one row per physical line.
    "lexicon_lines": _schema(("line_no", LongType()), ("line", StringType())),
    # Earlier index exports, one row per text line.
    "index_tuple_lines": _schema(("part_file", StringType()), ("line", StringType())),
    "index_tab_lines": _schema(("part_file", StringType()), ("line", StringType())),
    # The search service's request log.
    "search_requests": _schema(
        ("request_id", LongType()),
        ("sent_at", TimestampType()),
        ("received_at", TimestampType()),
        ("framework", StringType()),
        ("op", StringType()),
        ("data", StringType()),
    ),
    # Change feed of the text file folder.
    "file_events": _schema(
        ("event_id", LongType()),
        ("path", StringType()),
        ("event_type", StringType()),
        ("event_time", TimestampType()),
        ("text", StringType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
