"""Searches as of a time, suggestions, boolean queries and phrases against plain loops, on rows made up for these tests."""

import datetime as dt
import random
import re

import pytest
from quill.operators import line_queries as L
from quill.operators.suggestions import suggest_terms

WORDS = ["tree", "treat", "tea", "stone", "of", "the", "that", "this"]
DAY = lambda n: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=n)


def made_up_history(seed):
    pick = random.Random(seed)
    text = lambda: pick.choice([None, "", *("\n".join(" ".join(pick.choices(WORDS, k=pick.randrange(4))) for _ in range(3)) for _ in range(6))])
    files = [(f"a/{pick.randrange(6)}.txt", text(), 1, DAY(pick.randrange(30))) for _ in range(12)]
    files = list({(f[0], f[3]): f for f in files}.values())
    kinds = ["created", "modified", "deleted", "renamed"]
    events = [(i, f"a/{pick.randrange(8)}.txt", pick.choice(kinds), DAY(pick.randrange(30)), text()) for i in range(30)]
    return files + files[:3], events


def plain_corpus(files, events, now):
    """Lines of each path as of a time, each as its set of terms."""
    found = {}
    rows = [(p, (t, 0, -1), text) for p, text, _, t in files]
    rows += [(p, (t, 1, i), None if kind == "deleted" else text) for i, p, kind, t, text in events if kind == "deleted" or kind in ("created", "modified") and text is not None]
    for path, rank, text in sorted(rows, key=lambda r: r[1]):
        if rank[0] <= now:
            found[path] = text
    return {p: [{w for w in line.split() if len(w) > 2} for line in text.split("\n") if line] for p, text in found.items() if text is not None}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_are_the_nearest_terms(spark):
    pick = random.Random(5)
    make = lambda n: "".join(pick.choices("abcé", k=n))
    terms = {make(pick.randrange(3, 9)): pick.randrange(4) for _ in range(300)} | {"long" * 7: 1, "lung" + "long" * 6: 2}
    words = [make(pick.randrange(1, 9)) for _ in range(40)] + [" ABC ", "", "long" * 7 + "x", next(iter(terms)).upper()]
    found = suggest_terms(spark.createDataFrame([(w,) for w in set(words)], "word string"), spark.createDataFrame(list(terms.items()), "term string, docs long"), 5)
    expected = set()
    for word in set(words):
        own = word.strip(" ").lower()
        most = 0 if len(own) <= 2 else 1 if len(own) <= 5 else 2
        near = sorted((d, -n, t) for t, n in terms.items() if (d := plain_distance(own, t)) <= most)
        expected |= {(word, i + 1, t, d, -n) for i, (d, n, t) in enumerate(near[:5])}
    assert {tuple(r) for r in found.collect()} == expected


def test_boolean_queries(spark):
    rows = [(" ".join(w for i, w in enumerate(["tree", "stone", "tea", "and"]) if n >> i & 1),) for n in range(16)]
    lines = spark.createDataFrame(rows, "line_text string")
    has = lambda query: {r[0] for r in L.search_boolean(lines, query).collect()}
    plain = lambda test: {r[0] for r in rows if test(set(r[0].split()))}
    assert has("tree OR stone AND NOT tea") == plain(lambda s: "tree" in s or "stone" in s and "tea" not in s)
    assert has("NOT(TREE OR stone)") == has("NOT tree AND NOT stone") == plain(lambda s: not s & {"tree", "stone"})
    assert has("NOT NOT and") == plain(lambda s: "and" in s) and len(has("NOT of")) == 16
    for bad in ["", " ", "a b", "a AND", "(a", "a)", "()", "OR a", "NOT", "a AND OR b", "a NOT b"]:
        with pytest.raises(ValueError):
            L.search_boolean(lines, bad)


def test_exact_phrases(spark):
    rows = [("p", "d", i, t) for i, t in enumerate(["of the of the", "of - the", "often the", "of", "", "the of", "of of of"])]
    lines = spark.createDataFrame(rows, "path string, doc string, line_no int, line_text string")
    find = lambda phrase: sorted((r.line_no, r.pos) for r in L.search_exact_phrase(lines, L.query_tokens(spark, phrase)).collect())
    assert find("Of, THE!") == [(0, 1), (0, 3), (1, 1)]
    assert find("of of") == [(6, 1), (6, 2)] and find("the") == [(0, 2), (0, 4), (1, 2), (2, 2), (5, 1)]
    assert find(" .. ") == []
