"""Physical plans: filters reach the Parquet scan, small sides broadcast, no Python in tasks."""

import re

import pytest
from quill.plans import corpus as C
from quill.plans import records as RP
from quill.plans import service as SV
from quill.sources.store import load_index, save_index


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "index")
    save_index(C.standard_index(spark, sf0001), path)
    return load_index(spark, path)


def test_stored_index_is_term_sorted(spark, stored):
    terms = [r.term for r in stored.select("term").collect()]
    assert terms == sorted(terms)


def test_lexicon_join_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan(C.positivity_rank(spark, sf0001))


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(C.positivity_rank(spark, sf0001))
    assert "size_bytes" not in p


@pytest.mark.parametrize(
    "name",
    ["search_any", "search_all", "positivity_rank", "document_statistics", "corpus_size_summary", "top_terms"],
)
def test_no_python_in_corpus_plans(spark, sf0001, name):
    p = plan(getattr(C, name)(spark, sf0001))
    assert "Python" not in p and "ArrowEval" not in p


@pytest.mark.parametrize("fn", [SV.validate_search_requests, SV.request_phrase_counts, RP.index_line_records, RP.import_index_tuple])
def test_no_python_in_other_plans(spark, sf0001, fn):
    p = plan(fn(spark, sf0001))
    assert "Python" not in p and "ArrowEval" not in p
