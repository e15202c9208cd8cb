"""Searches of stored indexes with today's texts, and rankings by topic, against SQL and plain loops."""

import pytest

from helpers import assert_same, duckdb_rows, spark_rows
from quill.plans import corpus as C
from quill.plans import jobs as J
from quill.plans.reference_sql import reference_sql
from quill.sources.store import save_index


@pytest.mark.parametrize("name", ["search_stored_index_job", "rank_topic_positivity"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    assert_same(spark_rows(getattr(J, name)(spark, base)), duckdb_rows(base, reference_sql(name)))


def test_topics_of_lines_with_all_words(spark, sf0001, scratch_dir):
    save_index(C.standard_index(spark, sf0001), f"{scratch_dir}/index")
    found = J.rank_topic_positivity(spark, sf0001, "AND", "the and", f"{scratch_dir}/out", f"{scratch_dir}/index")
    entries = [r.term for r in C.lexicon(spark, sf0001).collect()]
    lines = {}
    for r in C.postings(spark, sf0001).collect():
        lines.setdefault((r.doc, r.line_no), []).append(r.term)
    expected = {}
    for (doc, _), terms in lines.items():
        if {"the", "and"} <= set(terms):
            n, score = expected.get(doc, (0, 0))
            expected[doc] = (n + 1, score + sum(map(entries.count, terms)))
    assert expected and {r.doc: (r.lines, r.score) for r in found.collect()} == expected
    ranked = [r.value for r in spark.read.text(f"{scratch_dir}/out/ranking").collect()]
    assert ranked == [f"({s},{d})" for d, (_, s) in sorted(expected.items(), key=lambda e: (-e[1][1], e[0]))]


@pytest.mark.parametrize("job", [J.search_stored_index_job, J.rank_topic_positivity])
def test_bad_queries_are_rejected(spark, sf0001, job):
    for mode, query in [("or", "that"), ("OR", "th[at")]:
        with pytest.raises(ValueError):
            job(spark, sf0001, mode, query)
