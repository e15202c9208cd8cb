"""Removing repeated passages, against counting every window of every text."""

import random
from collections import Counter

import pytest

from quill.llm import repeated_passages as rp


def plain_removal(texts, window):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for own in words:
        gone = {i + k for i in range(len(own) - window + 1) if count[tuple(own[i : i + window])] > 1 for k in range(window)}
        out.append((b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone)))
    return out


def made_up_texts(prose, n):
    """Texts of made-up words that share passages of many lengths, in all places."""
    pick = random.Random(8)
    shared = [prose(k, 900 + k) for k in (9, 11, 12, 13, 20, 34, 35, 36, 50, 90)]
    texts = [" ".join(x for k in range(pick.randrange(5)) for x in (prose(pick.randrange(30), 10 * i + k), pick.choice(shared))) for i in range(n)]
    odd = [None, "", " \t\n", "a b c  d\x0be\x1cf", "word", "twice " * 60, "Case " * 20, "case " * 20, texts[3], texts[3], texts[4].replace(" ", "\n\t ")]
    return texts + odd + [prose(3000, 5) + " " + shared[-1], prose(3000, 5)]


@pytest.mark.parametrize("window, sizes", [(12, (40, 300, 500)), (35, None), (9, None)])
def test_repeated_passages_against_counting_all_windows(table, prose, monkeypatch, window, sizes):
    if sizes:  # several shards, slices and parts
        for name, size in zip(("SHARD_PHRASES", "SHARD_WINDOWS", "PART_WORDS"), sizes):
            monkeypatch.setattr(rp, name, size)
        monkeypatch.setattr(rp, "PIECE_WORDS", 100)
    texts = made_up_texts(prose, 60)
    docs = table([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(4)
    found = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in rp.remove_repeated_passages(docs, window=window).collect()}
    assert [found[i] for i in range(len(texts))] == plain_removal(texts, window)


def test_phrases_of_one_repeated_word_stay_apart(table):
    texts = [" ".join([f"w{i}"] * 36) for i in range(700)]  # their letters in the automata are often equal
    found = rp.remove_repeated_passages(table([(t,) for t in texts], "text string")).agg({"n_removed": "min"}).first()
    assert found[0] == 36


def test_no_texts(table):
    assert rp.remove_repeated_passages(table([], "doc_id long, text string")).collect() == []
    assert [tuple(r) for r in rp.remove_repeated_passages(table([(None, None)], "doc_id long, text string")).collect()] == [(None, None, "", 0, 0)]
