"""Query pieces are whole Java regular expressions, whatever they end in."""

import pytest
from pyspark.sql import functions as F

from quill.functions.patterns import anchored, term_predicate
from quill.plans import records, service

TERMS = ["that", "th", "at", "x", "Qx", "thatc"]
CASES = [("(?x)that#c", ["that"]), ("\\\\Qx", []), ("\\Qx", ["x"]), ("\\Qx\\E", ["x"]), ("th(?:at)?", ["that", "th"]), ("th|x", ["th", "x"]), ("(?x)x|\\Qth", ["x", "th"])]


@pytest.mark.parametrize("piece, expected", CASES)
def test_pieces_match_whole_terms(spark, piece, expected):
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    assert sorted(r.term for r in terms.where(term_predicate(F.col("term"), [piece])).collect()) == sorted(expected)
    both = terms.crossJoin(spark.createDataFrame([(piece,)], "piece string").select(anchored(F.col("piece")).alias("regex")))
    assert sorted(r.term for r in both.where("term rlike regex").collect()) == sorted(expected)


def test_a_piece_that_only_wrapping_makes_valid_is_rejected(spark):
    with pytest.raises(ValueError):
        term_predicate(F.col("term"), ["th)(?:at"])


def test_a_malformed_line_fails_searches_for_other_terms(spark, scratch_dir):
    # The second line is malformed on purpose.
    lines = [("p", "(that,a.txt:1#2;)"), ("p", "(zebra,a.txt:1#2; b.txt:oops)")]
    spark.createDataFrame(lines, "part_file string, line string").write.parquet(f"{scratch_dir}/index_tuple_lines.parquet")
    with pytest.raises(Exception, match="malformed"):
        records.search_any_tuple_export(spark, scratch_dir, "that").collect()


def test_rejected_requests_and_events_are_written(spark, sf0001, scratch_dir):
    checked = service.validate_search_requests(spark, sf0001, f"{scratch_dir}/requests")
    kept_apart = spark.read.parquet(f"{scratch_dir}/requests/quarantine")
    assert {r.request_id for r in kept_apart.collect()} == {r.request_id for r in checked.where("not valid").collect()} != set()
    merged = service.apply_file_events(spark, sf0001, f"{scratch_dir}/events")
    assert merged.count() == service.merged_corpus(spark, sf0001).count() > 0
    assert spark.read.parquet(f"{scratch_dir}/events/quarantine").count() == service.quarantine_file_events(spark, sf0001).count()
