"""End-to-end jobs: build, store, export, look up, search and rank, with their writes.

Each job takes ``(spark, base_dir)`` plus optional parameters and an output
folder (by default a fresh folder under the session's shared checkpoint
folder). Results are written first and the returned DataFrame reads the written
table back, so callers never recompute the job and its lineage is cut at the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.patterns import require_valid, split_query
from quill.operators import index as I
from quill.operators import ranking as R
from quill.operators import requests as RQ
from quill.operators import search as S
from quill.operators.incremental import apply_changes, current_index, initialize, last_batch
from quill.operators.phrase_rows import phrase_rows
from quill.operators.text import split_lines
from quill.plans import corpus as C
from quill.plans import records as RP
from quill.plans.service import merged_corpus
from quill.session import new_run_dir
from quill.sources.index_text import (
    checked_tuple_term,
    tab_line_term,
    tab_lines,
    tuple_line_term,
    tuple_lines,
    unwritable_docs,
    write_lines,
)
from quill.sources.lexicon import lexicon_weights
from quill.sources.store import load_index, save_index
from quill.sources.tables import read_table

MODES = ("OR", "AND")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or new_run_dir(spark, name)).rstrip("/")


def build_index_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Build the standard index, store it as Parquet and export it as tuple text.

    Writes ``index/`` (Parquet ordered by term and doc; an existing index is
    kept unless ``overwrite``), ``index_tuple/`` (tuple-format text) and
    ``unwritable_docs/`` (document names left out of the text export).
    Returns the stored index.
    """
    out = _out(spark, out_dir, "build-index")
    save_index(C.standard_index(spark, base_dir), f"{out}/index", overwrite=overwrite)
    stored = load_index(spark, f"{out}/index")
    mode = "overwrite" if overwrite else "errorifexists"
    write_lines(tuple_lines(stored), f"{out}/index_tuple", overwrite=overwrite)
    unwritable_docs(stored).write.mode(mode).parquet(f"{out}/unwritable_docs")
    return stored


def build_compact_index_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Build the compact index of the line records and write it as tab text sorted by term.

    Each ``(path, line_offset)`` record counts once. Writes ``index/``
    (Parquet), ``index_tab/`` (tab-format text in term order) and
    ``unwritable_docs/``; returns the stored index.
    """
    out = _out(spark, out_dir, "build-compact-index")
    save_index(RP.compact_record_index(spark, base_dir), f"{out}/index", overwrite=overwrite)
    stored = load_index(spark, f"{out}/index")
    write_lines(tab_lines(stored), f"{out}/index_tab", ordered_by="term", overwrite=overwrite)
    unwritable_docs(stored).write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{out}/unwritable_docs")
    return stored


def export_index_tuple(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the corpus's standard index as tuple-format text: ``(term, line)`` read back."""
    out = _out(spark, out_dir, "export-tuple")
    save_index(C.standard_index(spark, base_dir), f"{out}/index")
    index = load_index(spark, f"{out}/index")
    write_lines(tuple_lines(index), f"{out}/index_tuple")
    unwritable_docs(index).write.parquet(f"{out}/unwritable_docs")
    written = spark.read.text(f"{out}/index_tuple").select(F.col("value").alias("line"))
    return written.select(tuple_line_term(F.col("line")).alias("term"), "line")


def export_index_tab(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the compact index of the line records as tab text in term order: ``(term, line)``."""
    out = _out(spark, out_dir, "export-tab")
    save_index(RP.compact_record_index(spark, base_dir), f"{out}/index")
    index = load_index(spark, f"{out}/index")
    write_lines(tab_lines(index), f"{out}/index_tab", ordered_by="term")
    unwritable_docs(index).write.parquet(f"{out}/unwritable_docs")
    written = spark.read.text(f"{out}/index_tab").select(F.col("value").alias("line"))
    return written.select(tab_line_term(F.col("line")).alias("term"), "line")


def search_word_tuple_job(spark: SparkSession, base_dir: str, word: str = "that", out_dir: str | None = None) -> DataFrame:
    """Write the tuple-export lines of one word, unchanged; every line's shape is checked."""
    out = _out(spark, out_dir, "search-word-tuple")
    lines = read_table(spark, base_dir, "index_tuple_lines")
    lines.where(checked_tuple_term(F.col("line")) == F.lit(word)).select("line").write.text(f"{out}/result")
    return spark.read.text(f"{out}/result").select(F.col("value").alias("line"))


def search_word_tab_job(spark: SparkSession, base_dir: str, word: str = "THAT", out_dir: str | None = None) -> DataFrame:
    """Write the tab-export lines of one word (case-insensitive), unchanged."""
    out = _out(spark, out_dir, "search-word-tab")
    lines = read_table(spark, base_dir, "index_tab_lines").where(F.instr("line", "\t") > 0)
    lines.where(tab_line_term(F.col("line")) == F.lower(F.lit(word))).select("line").write.text(f"{out}/result")
    return spark.read.text(f"{out}/result").select(F.col("value").alias("line"))


def phrase_hits(index: DataFrame, mode: str, pieces: list[str]) -> DataFrame:
    """OR or AND hits ``(doc, line_no, positions)`` of a validated query."""
    return S.search_any(index, pieces) if mode == "OR" else S.search_all(index, pieces)


def format_line_hit(doc: str = "doc", line_no: str = "line_no", positions: str = "positions", text: str = "line_text"):
    """``(line_no@doc,positions text)``."""
    return F.concat(
        F.lit("("), F.col(line_no).cast("string"), F.lit("@"), F.col(doc), F.lit(","),
        F.array_join(F.col(positions), " "), F.lit(" "), F.col(text), F.lit(")"),
    )


def search_phrase_job(
    spark: SparkSession,
    base_dir: str,
    mode: str = "OR",
    query: str = C.DEFAULT_QUERY,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Find corpus lines holding any (OR) or all (AND) query terms and write them with their text.

    Unknown modes and invalid patterns are rejected before any work. Hits come
    from the index stored at ``index_dir``, if given, and are written first. Only
    documents with hits are split into lines (a semi join), and hits are
    paired with every line text of their ``(doc, line_no)``. Writes ``hits/`` and
    ``result/`` (Parquet) and ``result_text/`` (one formatted line per row).
    """
    pieces = _checked_pieces(spark, mode, query)
    index = C.searched_index(spark, base_dir, index_dir)
    return _write_line_hits(spark, index, C.corpus(spark, base_dir), mode, pieces, _out(spark, out_dir, "search-phrase"))


def _checked_pieces(spark: SparkSession, mode: str, query: str) -> list[str]:
    """Pieces of a query; raises ValueError for an unknown mode or invalid patterns."""
    if mode not in MODES:
        raise ValueError(f"mode must be 'AND' or 'OR', not {mode!r}")
    pieces = split_query(query)
    require_valid(spark, pieces)
    return pieces


def _write_line_hits(
    spark: SparkSession, index: DataFrame, corpus: DataFrame, mode: str, pieces: list[str], out: str
) -> DataFrame:
    """Write the hits of a search, then each with the text that its line has in ``corpus``."""
    phrase_hits(index, mode, pieces).write.parquet(f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    hit_docs = corpus.join(hits.select("doc").distinct(), "doc", "left_semi")
    result = S.attach_line_text(hits, split_lines(hit_docs))
    result.select("doc", "line_no", "positions", "line_text").write.parquet(f"{out}/result")
    stored = spark.read.parquet(f"{out}/result")
    stored.select(format_line_hit().alias("line")).write.text(f"{out}/result_text")
    return stored


def search_stored_index_job(
    spark: SparkSession,
    base_dir: str,
    mode: str = "OR",
    query: str = C.DEFAULT_QUERY,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Search an index stored earlier and show each hit with the text its line has today.

    The index is the one at ``index_dir``, which is not built again, or without one
    that of the files as delivered. Texts come from these files with the change
    feed applied: a line may have other words by now, and hits on lines that no
    longer exist are left out. Writes what :func:`search_phrase_job` writes.
    """
    pieces = _checked_pieces(spark, mode, query)
    index = C.searched_index(spark, base_dir, index_dir)
    return _write_line_hits(spark, index, merged_corpus(spark, base_dir), mode, pieces, _out(spark, out_dir, "search-stored"))


def _write_ranking(spark: SparkSession, scores: DataFrame, out: str) -> DataFrame:
    scores.write.parquet(f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    ranked = R.order_ranking(stored).select(
        F.concat(F.lit("("), F.col("score").cast("string"), F.lit(","), F.col("doc"), F.lit(")")).alias("line")
    )
    ranked.write.text(f"{out}/ranking")
    return stored


def positivity_rank_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank corpus documents by lexicon word occurrences; write ``(score,doc)`` lines in rank order."""
    return _write_ranking(spark, C.scores(spark, base_dir), _out(spark, out_dir, "positivity-rank"))


def positivity_rank_tuple_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the documents of the stored tuple export by lexicon word occurrences."""
    return _write_ranking(spark, RP.positivity_rank_tuple_index(spark, base_dir), _out(spark, out_dir, "positivity-rank-tuple"))


def rank_topic_positivity(
    spark: SparkSession,
    base_dir: str,
    mode: str = "OR",
    query: str = C.DEFAULT_QUERY,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Rank documents by the lexicon words on the lines that a search finds: ``(doc, lines, score)``.

    ``lines`` counts a document's found lines. The index at ``index_dir`` serves both
    the search and the scores; without one, that of the corpus is stored first.
    Writes ``scores/`` and, in rank order, ``ranking/``.
    """
    pieces = _checked_pieces(spark, mode, query)
    out = _out(spark, out_dir, "rank-topic")
    if index_dir is None:
        index_dir = f"{out}/index"
        save_index(C.standard_index(spark, base_dir), index_dir)
    index = load_index(spark, index_dir)
    lines = (S.search_any if mode == "OR" else S.search_all_grouped)(index, pieces).select("doc", "line_no")
    words = I.explode_postings(index).join(lexicon_weights(C.lexicon(spark, base_dir)), "term")
    line_scores = words.groupBy("doc", "line_no").agg(F.sum("weight").alias("score"))
    scores = lines.join(line_scores, ["doc", "line_no"], "left").groupBy("doc").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("score")
    )
    return _write_ranking(spark, scores, out)


def refresh_index_from_events(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, parts: int = 64
) -> DataFrame:
    """Bring a stored standard index up to date with the change feed.

    The index is made from the delivered files unless it exists; the whole feed is
    then applied as one batch, which writes rows of touched documents only.
    Returns the current stored index.
    """
    root = _out(spark, out_dir, "refresh-index")
    initialize(spark, root, read_table(spark, base_dir, "text_files"), parts=parts)
    apply_changes(spark, root, last_batch(spark, root) + 1, read_table(spark, base_dir, "file_events"), parts=parts)
    return current_index(spark, root)


def serve_search_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid logged request against stored indexes and write its results.

    Stores the standard index of the corpus and the compact index of the line
    records once. Word lookups sent to the ``hadoop`` framework (in any case,
    padded or not) are answered from the compact index, ignoring case; all other
    requests from the standard index. Writes ``word_results`` (index rows of each
    looked-up word, by ``request_id``), ``phrase_queries`` (the query of each
    phrase search), ``phrase_results`` (hit lines, OR or AND, expanded AND rows
    included, once per distinct query) and ``rankings`` (the lexicon ranking,
    written once for all ranking requests); invalid requests go to
    ``quarantine``. Returns one summary row per distinct request: ``(request_id,
    op, valid, reason, result_rows)``.
    """
    out = _out(spark, out_dir, "serve-requests")
    checked = RQ.validate_requests(read_table(spark, base_dir, "search_requests"), "framework")
    checked.write.parquet(f"{out}/requests")
    checked = spark.read.parquet(f"{out}/requests")
    checked.where(~F.col("valid")).select("request_id", "op", "data", "reason").write.parquet(f"{out}/quarantine")

    save_index(C.standard_index(spark, base_dir), f"{out}/index")
    index = load_index(spark, f"{out}/index")
    save_index(RP.compact_record_index(spark, base_dir), f"{out}/index_compact")
    compact = load_index(spark, f"{out}/index_compact")

    folded = F.coalesce(F.lower(F.trim("framework")) == "hadoop", F.lit(False))
    words = RQ.word_requests(checked.where(~folded)).withColumnRenamed("word", "term")
    folded_words = RQ.word_requests(checked.where(folded)).select("request_id", F.lower("word").alias("term"))
    word_rows = words.join(index, "term").unionByName(folded_words.join(compact, "term"))
    word_rows.select("request_id", "term", "doc", "hits").write.parquet(f"{out}/word_results")

    # Pieces hold no space, so mode and pieces joined by spaces name a query.
    phrases = RQ.phrase_requests(checked).withColumn("query", F.concat_ws(" ", "mode", "pieces"))
    phrases.select("request_id", "query").write.parquet(f"{out}/phrase_queries")
    phrase_rows(phrases, index).write.parquet(f"{out}/phrase_results")

    _write_ranking(spark, C.scores(spark, base_dir), f"{out}/rankings")

    sizes = spark.read.parquet(f"{out}/phrase_results").groupBy("query").agg(F.count("*").alias("n"))
    counts = (
        spark.read.parquet(f"{out}/word_results").groupBy("request_id").agg(F.sum(F.size("hits")).alias("n"))
        .unionByName(spark.read.parquet(f"{out}/phrase_queries").join(sizes, "query").select("request_id", "n"))
    )
    ranked = spark.read.parquet(f"{out}/rankings/scores").count()
    n = F.when(F.col("op") == "positivityRank", F.lit(ranked)).otherwise(F.coalesce("n", F.lit(0)))
    return checked.join(counts, "request_id", "left").select(
        "request_id", "op", "valid", "reason", F.when(F.col("valid"), n).cast("long").alias("result_rows")
    )
