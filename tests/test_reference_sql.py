"""Every query with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from helpers import assert_same, duckdb_rows, spark_rows
from quill.plans import corpus as C
from quill.plans import records as RP
from quill.plans.reference_sql import available, reference_sql

CORPUS_QUERIES = [n for n in available() if hasattr(C, n)]


@pytest.mark.parametrize("name", CORPUS_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corpus_query_matches_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    actual = spark_rows(getattr(C, name)(spark, base))
    expected = duckdb_rows(base, reference_sql(name))
    assert_same(actual, expected)


RECORD_QUERIES = [n for n in available() if hasattr(RP, n)]


@pytest.mark.parametrize("name", RECORD_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_query_matches_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    actual = spark_rows(getattr(RP, name)(spark, base))
    expected = duckdb_rows(base, reference_sql(name))
    assert_same(actual, expected)


DEFAULT_MATCH = "regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*')"


@pytest.mark.parametrize("name", ["search_any", "search_all", "search_all_grouped"])
def test_frequent_term_queries_match_sql(spark, data_dir, name):
    base = f"{data_dir}/sf0.01"
    sql = reference_sql(name).replace(DEFAULT_MATCH, "regexp_full_match(term, 'the') OR regexp_full_match(term, 'an[a-z]')")
    actual = spark_rows(getattr(C, name)(spark, base, query="the an[a-z]"))
    assert_same(actual, duckdb_rows(base, sql))
