"""Queries over the delivered-files corpus of a table folder.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the raw
tables as ``<name>.parquet``, and returns a lazy DataFrame. The corpus is the
current version of every delivered path; the index is built in the same plan,
so Catalyst prunes and pushes filters through the whole chain. Searches given an
``index_dir`` read the index stored there instead, and no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.functions.patterns import split_query
from quill.operators import index as I
from quill.operators import ranking as R
from quill.operators import search as S
from quill.operators import stats as ST
from quill.operators import text as TX
from quill.sources.corpus import latest_names, latest_versions
from quill.sources.lexicon import parse_lexicon
from quill.sources.store import load_index
from quill.sources.tables import read_table

DEFAULT_QUERY = "that wi[a-z]*"


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus: ``(path, doc, text, modified_at)``, one current text per path."""
    return latest_versions(read_table(spark, base_dir, "text_files"))


def postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard postings ``(path, doc, line_no, pos, term)`` of the corpus."""
    return TX.standard_postings(corpus(spark, base_dir))


def standard_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard index ``(term, doc, hits)`` of the corpus."""
    return I.build_index(postings(spark, base_dir))


def searched_index(spark: SparkSession, base_dir: str, index_dir: str | None) -> DataFrame:
    """The standard index stored at ``index_dir``, or without one that of the corpus."""
    return load_index(spark, index_dir) if index_dir else standard_index(spark, base_dir)


def compact_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact postings ``(path, doc, line_no, pos, term)`` of the corpus."""
    return TX.tokenize_compact(corpus(spark, base_dir))


def compact_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact index ``(term, doc, hits)`` of the corpus."""
    return I.build_index_compact(corpus(spark, base_dir))


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed lexicon ``(line_no, entry_id, term)``."""
    return parse_lexicon(read_table(spark, base_dir, "lexicon_lines"))


def frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(term, doc, tf)`` of the standard index."""
    return I.term_frequencies(postings(spark, base_dir))


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score of every document of the standard index."""
    return R.document_scores(R.postings_frequencies(postings(spark, base_dir)), lexicon(spark, base_dir))


def read_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current text of every delivered path, named by base name."""
    return corpus(spark, base_dir)


def split_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered, lower-cased, non-empty lines of the corpus."""
    return TX.split_lines(corpus(spark, base_dir))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positioned tokens of the corpus lines, before the term filter."""
    return TX.tokenize(TX.split_lines(corpus(spark, base_dir)))


def filter_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard postings: tokens kept as index terms, with original positions."""
    return postings(spark, base_dir)


def tokenize_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact-rule postings of the corpus."""
    return TX.tokenize_compact(corpus(spark, base_dir))


def build_index_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact index of the corpus."""
    return compact_index(spark, base_dir)


def posting_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One posting-list record per term of the standard index."""
    return I.posting_lists(standard_index(spark, base_dir))


def search_word(spark: SparkSession, base_dir: str, word: str = "that", index_dir: str | None = None) -> DataFrame:
    """Index rows of one word, exact and case-sensitive."""
    return S.search_word(searched_index(spark, base_dir, index_dir), word)


def search_word_folded(spark: SparkSession, base_dir: str, word: str = "That") -> DataFrame:
    """Compact index rows of one word, case-insensitive."""
    return S.search_word_folded(compact_index(spark, base_dir), word)


def match_terms(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY, index_dir: str | None = None) -> DataFrame:
    """Index terms selected by the query's patterns."""
    return S.match_terms(searched_index(spark, base_dir, index_dir), split_query(query))


def term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits of each term in each document."""
    return frequencies(spark, base_dir)


def search_any(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY, index_dir: str | None = None) -> DataFrame:
    """OR search over corpus lines."""
    return S.search_any(searched_index(spark, base_dir, index_dir), split_query(query))


def search_all(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY, index_dir: str | None = None) -> DataFrame:
    """AND search over corpus lines, one row per combination of positions."""
    return S.search_all(searched_index(spark, base_dir, index_dir), split_query(query))


def search_all_grouped(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY, index_dir: str | None = None) -> DataFrame:
    """AND search over corpus lines, one row per line."""
    return S.search_all_grouped(searched_index(spark, base_dir, index_dir), split_query(query))


def lexicon_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequencies weighted by their lexicon entries."""
    return R.lexicon_hits(frequencies(spark, base_dir), lexicon(spark, base_dir))


def positivity_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score of every indexed document."""
    return scores(spark, base_dir)


def ranking_top_k(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k documents using lexicon words most often."""
    return R.ranking_top_k(scores(spark, base_dir), k)


def lexicon_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each lexicon word is listed and how much of the corpus it matches."""
    return R.lexicon_coverage(lexicon(spark, base_dir), frequencies(spark, base_dir))


def positivity_rank_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon scores computed on the compact index rules."""
    compact = R.postings_frequencies(TX.tokenize_compact(corpus(spark, base_dir)))
    return R.document_scores(compact, lexicon(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of the lexicon scores."""
    return R.score_quantiles(scores(spark, base_dir), [0.5, 0.9, 0.99])


def top_terms(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The most frequent terms of the standard index."""
    return ST.top_terms(frequencies(spark, base_dir), k)


def document_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: files, lines, tokens, postings and distinct terms."""
    return ST.document_statistics(corpus(spark, base_dir))


def base_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that merge several files of the same base name."""
    return ST.base_name_collisions(latest_names(read_table(spark, base_dir, "text_files")))


def check_doc_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose names the text index formats cannot carry."""
    return ST.check_doc_names(latest_names(read_table(spark, base_dir, "text_files")))


def corpus_size_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row sizing the corpus and both indexes."""
    c = corpus(spark, base_dir)
    return ST.corpus_size_summary(spark, c, TX.standard_postings(c), TX.tokenize_compact(c))


def approx_distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct index terms."""
    return ST.approx_distinct_terms(postings(spark, base_dir))


def approx_frequent_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms held by at least one percent of documents."""
    return ST.frequent_terms(frequencies(spark, base_dir), 0.01)
