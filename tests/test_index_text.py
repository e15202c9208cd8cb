"""Text export and import of the index: exact round trips and malformed lines."""

import pytest

from quill.operators import index as I
from quill.plans import records as RP

TEXTS = [
    ("a/x.txt", "x.txt", "alpha beta alpha\n\ngamma, alpha"),
    ("b/y.txt", "y.txt", "beta beta\r\nzeta"),
    ("c/my file.txt", "my file.txt", "alpha only"),
]


def as_set(df):
    return sorted((r.term, r.doc, [tuple(h) for h in r.hits]) for r in df.collect())


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(TEXTS, "path string, doc string, text string")


def test_stored_exports_parse(spark, sf0001):
    assert RP.import_index_tuple(spark, sf0001).count() > 0
    assert RP.import_index_tab(spark, sf0001).count() > 0
