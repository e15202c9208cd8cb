import itertools
import re

from quill.llm import near_duplicates as near
from quill.llm.components import connected_components

SCHEMA = "doc_id long, text string, class_id string"


def grams(text, size=5):
    words = re.findall(r"[0-9a-z]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else {text or ""}


def brute_force(rows, threshold=0.8):
    sets = {i: grams(text) for i, text in rows}
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def edited(text, at, word):
    words = text.split()
    return " ".join([*words[:at], word, *words[at + 1 :]])


def test_classes_and_links_match_all_pairs(spark, table, prose, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 7)  # so that the large group spans several blocks
    base = prose(300, 1)
    texts = [base, base.upper(), base + "!", *(edited(base, 10 * i + 5, f"new{i}") for i in range(25))]
    texts += [prose(80, i) for i in range(50, 60)] + ["short one", "Short, one.", "", None, "...", "...", "!!", "a", prose(30_000, 3)]
    rows = list(enumerate(texts, 100))
    found = near.similarity_classes(table([(*r, "x") for r in rows], SCHEMA))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == brute_force(rows)


def test_one_document_of_each_class_stays(table, prose):
    docs = table([(1, "a copy", "x"), (2, "A copy", "y"), (3, "another text", None), (4, None, None)], SCHEMA)
    kept = near.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_empty_table(table):
    assert near.similarity_classes(table([], SCHEMA)).collect() == []


def test_band_shape_reaches_the_recall():
    for threshold, recall in [(0.8, 0.999), (0.5, 0.9), (0.9, 0.99)]:
        bands, rows = near.band_shape(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall


def test_components_of_a_long_path(table):
    edges = [(i, i + 1) for i in range(1, 60)] + [(200, 100), (7, 7), (300, 300)]
    found = {r.node: r.component for r in connected_components(table(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 200: 100}
