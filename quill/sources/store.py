"""Stored tables: an index kept for later queries, and tables made once and read from then on.

``save_index``/``load_index`` keep an index built once for any number of later
queries: rows are range-partitioned and sorted by ``(term, doc)``, so Parquet
min/max statistics let a term lookup skip almost every row group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# What Spark says of a folder that is missing, or in which no file is complete yet.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def save_index(index: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write an index as Parquet ordered by term and doc.

    An existing index is never replaced unless ``overwrite`` is set.
    """
    index.orderBy("term", "doc").write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def load_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`save_index`."""
    return spark.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table with at least one complete file is at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return False
        raise
    return True


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made on the first call and read back on later ones.

    A second small table is written when the first is whole, so a stop in between
    leaves nothing that a later call would take for the complete table.
    """
    if not is_written(spark, f"{path}/complete"):
        make().write.mode("overwrite").parquet(f"{path}/rows")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")
    return spark.read.parquet(f"{path}/rows")
