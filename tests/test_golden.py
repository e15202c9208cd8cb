"""Hand-derived results on a five-file corpus covering case, CRLF, blank lines and ties."""

import pytest

from quill.operators import index as I
from quill.operators import ranking as R
from quill.operators import text as TX
from quill.sources.lexicon import parse_lexicon

FILES = [
    ("a.txt", "The modem is a Device.\n\nA good modem, a GOOD computer!\n"),
    ("b.txt", "computer-device 42 don't\r\n\r\nmail@host.com x86 3com\r\n"),
    ("c.txt", "no go 123"),
    ("d.txt", ""),
    ("e.txt", "good good modem modem"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame([(f"docs/{d}", d, t) for d, t in FILES], "path string, doc string, text string")


@pytest.fixture(scope="module")
def index(corpus):
    return I.build_index(TX.standard_postings(corpus)).cache()


def lines_of(df):
    return sorted(r.line for r in df.collect())


def test_split_lines(corpus):
    got = sorted((r.doc, r.line_no, r.line_text) for r in TX.split_lines(corpus).collect())
    assert got == [
        ("a.txt", 1, "the modem is a device."),
        ("a.txt", 2, "a good modem, a good computer!"),
        ("b.txt", 1, "computer-device 42 don't\r"),
        ("b.txt", 2, "\r"),
        ("b.txt", 3, "mail@host.com x86 3com\r"),
        ("c.txt", 1, "no go 123"),
        ("e.txt", 1, "good good modem modem"),
    ]


def rows(df):
    return sorted((r.doc, r.line_no, list(r.positions)) for r in df.collect())


def test_ranking(spark, index):
    # Lexicon lines with a header, capitalised, extra-field, padded, quoted and empty entries.
    raw = [",word", "0,good", "1,Device", "2,great,extra", "3, modem", '4,"computer"', "5", "6,"]
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(raw)], "line_no long, line string")
    lex = parse_lexicon(lines)
    assert sorted(r.term for r in lex.collect()) == sorted(["word", "good", "Device", "great", " modem", '"computer"'])
    scores = R.document_scores(I.index_frequencies(index), lex)
    assert [(r.doc, r.score) for r in R.order_ranking(scores).collect()] == [("a.txt", 2), ("e.txt", 2), ("b.txt", 0)]
    doubled = lex.unionByName(lex.where("term = 'good'"))
    got = {r.doc: r.score for r in R.document_scores(I.index_frequencies(index), doubled).collect()}
    assert got == {"a.txt": 4, "e.txt": 4, "b.txt": 0}


def test_empty_lexicon_scores_zero(spark, index):
    empty = spark.createDataFrame([], "line_no long, entry_id string, term string")
    got = {r.doc: r.score for r in R.document_scores(I.index_frequencies(index), empty).collect()}
    assert got == {"a.txt": 0, "b.txt": 0, "e.txt": 0}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("foo_bar[baz]\\qux", [("foo", 1), ("bar", 2), ("baz", 3), ("qux", 4)]),
        ("été café key=val", [("café", 2), ("key=val", 3)]),
        ("one\rtwo", [("one", 1), ("two", 2)]),
        ("a\U0001F600", []),
    ],
)
def test_token_edge_cases(spark, text, expected):
    corpus = spark.createDataFrame([("x/f.txt", "f.txt", text)], "path string, doc string, text string")
    got = [(r.term, r.pos) for r in TX.standard_postings(corpus).orderBy("pos").collect()]
    assert got == expected


def test_blank_line_of_spaces_counts(spark):
    corpus = spark.createDataFrame([("f.txt", "f.txt", "one\n \ntwo")], "path string, doc string, text string")
    got = [(r.term, r.line_no) for r in TX.standard_postings(corpus).orderBy("line_no").collect()]
    assert got == [("one", 1), ("two", 3)]


def test_similar_names_stay_apart(spark):
    corpus = spark.createDataFrame(
        [("1.txt", "1.txt", "alpha"), ("11.txt", "11.txt", "alpha")], "path string, doc string, text string"
    )
    got = sorted((r.doc, [tuple(h) for h in r.hits]) for r in I.build_index(TX.standard_postings(corpus)).collect())
    assert got == [("1.txt", [(1, 1)]), ("11.txt", [(1, 1)])]
