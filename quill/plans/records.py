"""Queries over line records of large files and over stored index exports.

Each function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.patterns import require_valid, split_query
from quill.operators import index as I
from quill.operators import ranking as R
from quill.operators import search as S
from quill.operators import text as TX
from quill.plans.corpus import DEFAULT_QUERY, lexicon
from quill.sources.corpus import distinct_records
from quill.sources.index_text import parse_tab_lines, parse_tuple_lines
from quill.sources.tables import read_table


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct line records ``(path, doc, line_offset, line)``."""
    return distinct_records(read_table(spark, base_dir, "text_lines"))


def compact_record_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact index ``(term, doc, hits)`` of the line records."""
    return I.build_index_compact(records(spark, base_dir))


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line records, each ``(path, line_offset)`` once, tagged with base name."""
    return records(spark, base_dir)


def index_line_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard index of the line records, keyed by full path."""
    return I.index_line_records(read_table(spark, base_dir, "text_lines").select(
        "path", F.substring_index("path", "/", -1).alias("doc"), "line_offset", "line"
    ))


def search_phrase_records(
    spark: SparkSession, base_dir: str, mode: str = "OR", query: str = DEFAULT_QUERY
) -> DataFrame:
    """Lines of the large files holding any (OR) or all (AND) query terms.

    Output ``(path, line_offset, line_no, positions, line_text)``; the offset and
    lower-cased text come from the numbered record of each hit line.
    """
    if mode not in ("OR", "AND"):
        raise ValueError(f"mode must be 'AND' or 'OR', not {mode!r}")
    pieces = split_query(query)
    require_valid(spark, pieces)
    raw = read_table(spark, base_dir, "text_lines").select(
        "path", F.substring_index("path", "/", -1).alias("doc"), "line_offset", "line"
    )
    numbered = TX.number_records(raw)
    index = I.index_line_records(raw)
    if mode == "OR":
        hits = S.search_any(index, pieces, line_key="path")
    else:
        hits = S.search_all(index, pieces, line_key="path")
    lines = numbered.select("path", "line_no", "line_offset", F.lower("line").alias("line_text"))
    return hits.join(lines, ["path", "line_no"]).select("path", "line_offset", "line_no", "positions", "line_text")


def search_word_records(spark: SparkSession, base_dir: str, word: str = "that") -> DataFrame:
    """Every occurrence of one word in the large files: ``(path, line_offset, line_no, pos)``.

    The word is compared exactly. ``line_offset`` is where its line starts in the
    file, so a reader can jump there.
    """
    hits = I.record_postings(records(spark, base_dir)).where(F.col("term") == F.lit(word))
    return hits.select("path", "line_offset", "line_no", "pos")


def positivity_rank_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon scores of the large files, on the compact rules."""
    freqs = R.postings_frequencies(TX.tokenize_compact(records(spark, base_dir)))
    return R.document_scores(freqs, lexicon(spark, base_dir))


def tuple_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the stored tuple-format export."""
    return parse_tuple_lines(read_table(spark, base_dir, "index_tuple_lines"))


def tab_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the stored tab-format export."""
    return parse_tab_lines(read_table(spark, base_dir, "index_tab_lines"))


def import_index_tuple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-load the tuple-format export into ``(term, doc, hits)``."""
    return tuple_index(spark, base_dir)


def import_index_tab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-load the tab-format export into ``(term, doc, hits)``."""
    return tab_index(spark, base_dir)


def explode_tuple_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hit of the tuple-format export."""
    return I.explode_postings(tuple_index(spark, base_dir))


def search_any_tuple_export(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """OR search over the tuple-format export: lines and positions, no text."""
    return S.search_any(tuple_index(spark, base_dir), split_query(query))


def positivity_rank_tab_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon scores of the documents of the tab-format export."""
    return R.document_scores(I.index_frequencies(tab_index(spark, base_dir)), lexicon(spark, base_dir))


def positivity_rank_tuple_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon scores of the documents of the tuple-format export."""
    return R.document_scores(I.index_frequencies(tuple_index(spark, base_dir)), lexicon(spark, base_dir))
