"""Keeping the stored index and ranking current while change streams arrive.

File events stream into :mod:`quill.operators.incremental`: each micro-batch is
one batch there, under the same number, so a replayed batch adds nothing; the
latest version of a file wins, so batch boundaries and arrival order do not
change the result.

Line records of large files stream into the compact index: streaming
deduplication keeps the ``(path, line_offset)`` pairs already seen in the
query's state, and each micro-batch writes its partial index rows to a folder
named after it, replacing it if the batch is replayed; readers merge the parts
per ``(term, doc)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.text import base_name
from quill.operators import changes as CH
from quill.operators.incremental import apply_changes, current_index, current_scores, initialize
from quill.operators.index import build_index_compact
from quill.plans.corpus import lexicon
from quill.session import new_run_dir
from quill.sources.tables import read_table
from quill.streaming.sources import backlog_stream, run_until_caught_up


def start_file_event_updates(
    events: DataFrame, root: str, out: str, checkpoint: str, lexicon_df: DataFrame | None = None,
    available_now: bool = True, parts: int = 64,
):
    """Start a query applying streamed file events to the tables under ``root`` (initialized beforehand)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        CH.quarantine_events(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        apply_changes(batch.sparkSession, root, batch_id + 1, batch, lexicon_df, parts)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_compact_record_updates(records: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start a query adding the compact index rows of newly seen line records to the parts under ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = build_index_compact(batch.select("path", base_name(F.col("path")).alias("doc"), "line"))
        rows.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    writer = (
        records.dropDuplicates(["path", "line_offset"])
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _merge_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("term", "doc").agg(F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))


def compact_index_of_parts(spark: SparkSession, root: str) -> DataFrame:
    """The compact index: the parts under ``root`` merged per ``(term, doc)``."""
    return _merge_parts(spark.read.parquet(root))


def merge_parts(spark: SparkSession, root: str, new_root: str) -> None:
    """Write the same index to ``new_root`` in two parts, so that later reads touch fewer files.

    Run it while the stream is stopped, then go on with ``new_root`` and the same
    checkpoint. The last batch stays apart, since a restart may replay it.
    """
    parts = spark.read.parquet(root)
    last = parts.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    _merge_parts(parts.where(F.col("batch") < last)).write.parquet(f"{new_root}/batch={last - 1}")
    parts.where(F.col("batch") == last).drop("batch").write.parquet(f"{new_root}/batch={last}")


def stream_index_file_events(spark: SparkSession, base_dir: str, out_dir: str | None = None, parts: int = 64) -> DataFrame:
    """Keep the standard index current from the change feed as a stream; return the final index."""
    out = out_dir or new_run_dir(spark, "index-file-events")
    root = f"{out}/store"
    initialize(spark, root, read_table(spark, base_dir, "text_files"), parts=parts)
    events = backlog_stream(spark, base_dir, "file_events")
    run_until_caught_up(start_file_event_updates(events, root, out, f"{out}/_checkpoint", parts=parts))
    return current_index(spark, root)


def stream_rank_file_events(spark: SparkSession, base_dir: str, out_dir: str | None = None, parts: int = 64) -> DataFrame:
    """Keep the lexicon ranking current from the change feed as a stream; return the final scores."""
    out = out_dir or new_run_dir(spark, "rank-file-events")
    root, words = f"{out}/store", lexicon(spark, base_dir)
    initialize(spark, root, read_table(spark, base_dir, "text_files"), words, parts)
    events = backlog_stream(spark, base_dir, "file_events")
    run_until_caught_up(start_file_event_updates(events, root, out, f"{out}/_checkpoint", words, parts=parts))
    return current_scores(spark, root)


def stream_compact_index_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the compact index of the line records as they stream in; return the final index."""
    out = out_dir or new_run_dir(spark, "compact-records")
    records = backlog_stream(spark, base_dir, "text_lines")
    run_until_caught_up(start_compact_record_updates(records, f"{out}/parts", f"{out}/_checkpoint"))
    return compact_index_of_parts(spark, f"{out}/parts")
