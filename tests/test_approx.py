"""Approximate profiles stay within their stated error of exact counts."""

from pyspark.sql import functions as F

from quill.plans import corpus as C


def test_distinct_terms_within_two_percent(spark, sf001):
    estimate = C.approx_distinct_terms(spark, sf001).first().terms
    exact = C.postings(spark, sf001).select("term").distinct().count()
    assert abs(estimate - exact) <= 0.02 * exact


def test_frequent_terms_bounds(spark, sf001):
    freqs = C.frequencies(spark, sf001)
    n = freqs.select("doc").distinct().count()
    df = {r.term: r.df for r in freqs.groupBy("term").agg(F.count("*").alias("df")).collect()}
    got = {r.term: r.df_estimate for r in C.approx_frequent_terms(spark, sf001).collect()}
    assert {t for t, d in df.items() if d >= 0.01 * n} <= set(got)
    assert all(df[t] >= 0.005 * n for t in got)
    assert all(abs(got[t] - df[t]) <= 0.001 * n for t in got)


def test_score_quantiles_rank_error(spark, sf001):
    scores = sorted(r.score for r in C.scores(spark, sf001).collect())
    n = len(scores)
    for row in C.approx_score_quantiles(spark, sf001).collect():
        v = row.score
        assert v in scores
        assert sum(s <= v for s in scores) >= (row.q - 0.01) * n
        assert sum(s < v for s in scores) <= (row.q + 0.01) * n
