"""Lexicon word lists, parsed from their raw CSV lines.

A line is split at every comma with trailing empty fields dropped; lines left
with fewer than two fields are skipped; the entry is the second field verbatim
(no trimming, unquoting or case folding). A header line is an ordinary entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """``(line_no, entry_id, term)`` for every usable lexicon line."""
    # Dropping trailing empty fields is the same as dropping trailing commas.
    body = F.regexp_replace("line", r",+\z", "")
    fields = F.split(body, ",")
    return lexicon_lines.where(F.instr(body, ",") > 0).select(
        "line_no",
        F.get(fields, 0).alias("entry_id"),
        F.get(fields, 1).alias("term"),
    )


def read_lexicon_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon CSV file (or glob) and parse it.

    Physical lines are read as text; ``line_no`` is a unique, increasing id per
    line (not a dense count), which is all the ranking needs.
    """
    lines = spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line")
    )
    return parse_lexicon(lines)


def lexicon_weights(lexicon: DataFrame) -> DataFrame:
    """``(term, weight)``: the number of lexicon entries naming each term."""
    return lexicon.groupBy("term").agg(F.count("*").alias("weight"))
