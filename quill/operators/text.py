"""Line splitting and tokenizing of a corpus, as narrow (shuffle-free) steps.

All steps are generators over built-in regular-expression functions, so they
run in the task that holds the file and need no shuffle; Spark fuses them with
the scan and any filter that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.functions import text as T

# Line records are numbered per block of offsets, so that one huge file is
# numbered by many tasks at once: a block holds the records whose offsets share
# ``line_offset div RECORD_BLOCK_BYTES``.
RECORD_BLOCK_BYTES = 1 << 22


def split_lines(corpus: DataFrame) -> DataFrame:
    """Numbered, lower-cased, non-empty lines: ``(path, doc, line_no, line_text)``.

    Text is split at LF only (a CR stays in the line); empty lines are dropped
    before numbering, so ``line_no`` counts non-empty lines from 1.
    """
    return corpus.select(
        "path", "doc", F.posexplode(T.standard_lines(F.col("text"))).alias("i", "line")
    ).select(
        "path",
        "doc",
        (F.col("i") + 1).cast("int").alias("line_no"),
        F.lower("line").alias("line_text"),
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Positioned tokens of lines, before any term filter.

    Input ``(…, line_no, line_text)``; output adds ``pos`` (from 1 within the
    line) and ``token`` and drops ``line_text``.
    """
    keys = [c for c in lines.columns if c != "line_text"]
    return lines.select(
        *keys, F.posexplode(T.standard_tokens(F.col("line_text"))).alias("i", "token")
    ).select(*keys, (F.col("i") + 1).cast("int").alias("pos"), "token")


def filter_terms(tokens: DataFrame) -> DataFrame:
    """Tokens that are standard index terms, keeping their original positions."""
    keys = [c for c in tokens.columns if c != "token"]
    return tokens.where(T.is_standard_term(F.col("token"))).select(
        *keys, F.col("token").alias("term")
    )


def standard_postings(corpus: DataFrame) -> DataFrame:
    """Standard postings ``(path, doc, line_no, pos, term)`` of a corpus."""
    return filter_terms(tokenize(split_lines(corpus)))


def tokenize_compact(corpus: DataFrame) -> DataFrame:
    """Compact postings ``(path, doc, line_no, pos, term)`` of a corpus or of records.

    The text (``text`` of a corpus, or ``line`` of line records) is lower-cased
    and split at LF, CR or CRLF; only tokens starting with a-z are kept and
    numbered from 0 within their line; ``line_no`` is always 0, so several lines
    of one file give equal ``(path, pos)`` pairs and all of them count.
    """
    source = "text" if "text" in corpus.columns else "line"
    return (
        corpus.select("path", "doc", F.explode(T.compact_lines(F.lower(source))).alias("line"))
        .select("path", "doc", F.posexplode(T.compact_terms(F.col("line"))).alias("pos", "term"))
        .select("path", "doc", F.lit(0).alias("line_no"), F.col("pos").cast("int").alias("pos"), "term")
    )


def number_records(records: DataFrame) -> DataFrame:
    """Number the non-empty line records of each file in offset order.

    Input ``(path, doc, line_offset, line)`` with each ``(path, line_offset)``
    present once or repeated (repeats are dropped here). Output adds
    ``line_no``, counting non-empty lines of the path from 1.

    A file can hold a large share of all records, so numbering never puts one
    file into one task: records are shuffled once by ``(path, block)``, each
    block numbers its own records, and a running total of the per-block counts
    (one small row per block) gives each block its starting number.
    """
    # The records are shuffled once, into the session's configured number of
    # partitions: tokenizing them afterwards costs far more than their size in
    # bytes suggests, so the partition count is not left to byte-based
    # coalescing.
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked = (
        records.where(F.col("line") != "")
        .withColumn("block", F.floor(F.col("line_offset") / RECORD_BLOCK_BYTES))
        .repartition(partitions, "path", "block")
        .dropDuplicates(["path", "block", "line_offset"])
    )
    in_block = blocked.withColumn(
        "n", F.row_number().over(Window.partitionBy("path", "block").orderBy("line_offset"))
    )
    starts = (
        blocked.groupBy("path", "block")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "start",
            F.coalesce(
                F.sum("size").over(
                    Window.partitionBy("path")
                    .orderBy("block")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("path", "block", "start")
    )
    return in_block.join(starts, ["path", "block"]).select(
        "path",
        "doc",
        "line_offset",
        "line",
        (F.col("start") + F.col("n")).cast("int").alias("line_no"),
    )
