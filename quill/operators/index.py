"""Inverted-index aggregates and their inverse.

An index is ``(term, doc, hits array<struct<line_no:int,pos:int>>)`` with one
row per term and document, hits ordered by line then position. Keying rows by
``(term, doc)`` rather than by term alone bounds a row by the size of one
document and spreads a frequent term over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.operators.text import filter_terms, number_records, tokenize, tokenize_compact


def hit() -> Column:
    """A hit: ``struct(line_no, pos)``; sorting hits orders them by line, then position."""
    return F.struct("line_no", "pos")


def group_hits(postings: DataFrame, key: str = "doc") -> DataFrame:
    """Group postings ``(term, key, line_no, pos)`` into index rows.

    ``collect_list`` keeps repeated locations (compact rules can repeat them);
    partial aggregation merges each task's postings of a (term, key) before the
    shuffle, so the shuffle carries about one row per index row and task.
    """
    return postings.groupBy("term", key).agg(F.array_sort(F.collect_list(hit())).alias("hits"))


def build_index(postings: DataFrame) -> DataFrame:
    """Standard index from standard postings."""
    return group_hits(postings)


def build_index_compact(corpus: DataFrame) -> DataFrame:
    """Compact index of a corpus or of distinct line records.

    All lines have number 0, so a frequent term has few distinct hits in a document.
    They are counted first, and a task gathers these counts instead of every hit.
    """
    counted = tokenize_compact(corpus).groupBy("term", "doc", "line_no", "pos").agg(F.count("*").cast("int").alias("n"))
    places = counted.groupBy("term", "doc").agg(F.array_sort(F.collect_list(F.struct(hit().alias("hit"), "n"))).alias("places"))
    return places.select("term", "doc", F.flatten(F.transform("places", lambda p: F.array_repeat(p["hit"], p["n"]))).alias("hits"))


def explode_postings(index: DataFrame) -> DataFrame:
    """One row per hit: ``(term, doc, line_no, pos)``. No shuffle."""
    return index.select("term", "doc", F.inline("hits"))


def term_frequencies(postings: DataFrame) -> DataFrame:
    """``(term, doc, tf)``: hits of each term in each document.

    Counted straight from postings with a hash aggregate, so no hit arrays are
    built.
    """
    return postings.groupBy("term", "doc").agg(F.count("*").cast("int").alias("tf"))


def index_frequencies(index: DataFrame) -> DataFrame:
    """``(term, doc, tf)`` of a stored index: the size of each hit list."""
    return index.select("term", "doc", F.size("hits").alias("tf"))


def posting_lists(index: DataFrame) -> DataFrame:
    """One record per term with all its documents.

    ``docs`` is ordered by document name (code point order); ``df`` counts the
    documents and ``occurrences`` the hits. A record holds every document of
    its term, so this shape is for export and single-term answers.
    """
    return index.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("doc", "hits"))).alias("docs"),
        F.count("*").alias("df"),
        F.sum(F.size("hits")).cast("long").alias("occurrences"),
    )


def index_line_records(records: DataFrame) -> DataFrame:
    """Standard index of line records, keyed by full path.

    Records are numbered per path (see :func:`number_records`), lower-cased and
    tokenized with the standard rules. Output ``(term, path, hits)``.
    """
    postings = record_postings(records)
    return group_hits(postings, key="path")


def record_postings(records: DataFrame) -> DataFrame:
    """Standard postings of line records: ``(path, doc, line_offset, line_no, pos, term)``."""
    numbered = number_records(records).select(
        "path", "doc", "line_offset", "line_no", F.lower("line").alias("line_text")
    )
    return filter_terms(tokenize(numbered))
