"""Every stage that filters or orders documents, on rows with nulls, repeats and clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quill.llm import decontaminate, language, mixing, near_duplicates, quality, secret_scan, toxicity

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, own_id long, own_source string, leaked_id long, "
    "repeated_id long, class_id long, item_id long, label int, amount long, found string, words string"
)


@pytest.fixture
def odd(table, prose):
    """Made-up documents: a null id, a row twice, no text, no source, one very long text; other columns clash with internal names."""
    rows = [
        (1, prose(60, 1), "a", "x"), (1, prose(60, 1), "a", "x"), (2, prose(60, 2), None, None), (3, None, None, "x"),
        (4, "", "b", "y"), (5, prose(30_000, 5), "b", "y"), (None, prose(60, 6), "a", "x"), (None, None, None, None), (7, prose(60, 2), "a", "y"),
    ]
    return table([(i, t, l, s, None, 1, "x", 1, 1, 1, 1, 1, 1, "x", "x") for i, t, l, s in rows], SCHEMA)


def ids(found):
    return sorted((r.doc_id for r in found.collect()), key=lambda i: (i is None, i))


ALL = [1, 1, 2, 3, 4, 5, 7, None, None]


def test_documents_without_any_known_language_are_kept(odd, spark):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, unlabelled, "")
    assert ids(kept) == [1, 1, 2, 5, 7, None] and kept.where("lang is not null").count() == 0
    assert ids(corpus_pipeline.identify_languages(spark, odd, "")) == [1, 1, 2, 5, 7, None]


def test_mixing_keeps_each_row_once(odd):
    mixed = mixing.mix_sources(odd)
    assert ids(mixed) == ALL and mixed.columns == [*odd.columns, "mix_slot", "mix_place"]
    assert mixed.where("mix_slot is null or own_id != 1").count() == 0


def test_near_duplicates_of_odd_rows(odd):
    kept = near_duplicates.keep_one_of_each(odd)
    assert ids(kept) == [1, 2, 3, 5, None, None] and kept.columns == odd.columns


def test_benchmark_leaks_of_odd_rows(odd, table, prose):
    items = table([(1, prose(60, 2)), (None, prose(60, 6)), (3, None), (4, "")], "item_id long, text string")
    kept = decontaminate.drop_contaminated(odd, items)
    assert ids(kept) == [1, 1, 3, 4, 5, None, None] and kept.columns == odd.columns


def test_scores_and_masks_keep_each_row_once(odd):
    assert ids(language.identify_language(odd, language.fit_profiles(odd))) == ALL
    assert ids(secret_scan.redact_secrets(odd, None)) == ALL
    labels = odd.select("doc_id", F.lit(1).alias("label"), F.lit(0).alias("toxic")).distinct()
    assert ids(quality.score_quality(odd, quality.fit_quality(odd, labels, ["n_chars"]), ["n_chars"])) == ALL
    assert ids(toxicity.score_toxicity(odd, toxicity.fit_toxicity(toxicity.with_labels(odd, labels, "toxic")))) == ALL
