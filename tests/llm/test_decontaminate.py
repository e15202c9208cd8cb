import re

from quill.llm.decontaminate import drop_contaminated, find_contamination

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    passages = {}
    for item, text in items:
        own = words(text)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            passages.setdefault(tuple(own[i : i + n]), set()).add(item)
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for passage, of in passages.items():
            for i in range(len(own) - len(passage) + 1):
                if tuple(own[i : i + len(passage)]) == passage:
                    hit |= set(range(i, i + len(passage)))
                    found |= of
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def test_hits_match_a_plain_search(table, prose):
    item = prose(30, 1).split()
    items = [(1, " ".join(item)), (2, "Exactly ten words are in this made up item here"), (3, "Tiny Été"), (4, None), (5, "..."), (6, " ".join(item[12:28])), (6, " ".join(item[12:28]))]
    docs = [
        (1, prose(40, 2) + " " + " ".join(item[5:20]).upper() + ", " + prose(20, 3)),
        (2, " ".join(item[3:12])),  # nine words: one too few
        (3, " ".join(item[0:10] + item[0:10] + item[1:11])),
        (4, "exactly TEN words; are in this made-up item here"),
        (5, "tiny Été tiny été"), (6, None), (7, ""), (8, "?!"), (9, "loud " * 5000 + " ".join(item)), (10, "same same same same same same same same same same same"),
    ]
    found = find_contamination(table([(*d, "x") for d in docs], DOCS), table(items, ITEMS))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == brute_force(docs, items)


def test_empty_tables(table):
    docs = table([(1, "some words", None)], DOCS)
    assert [tuple(r) for r in find_contamination(docs, table([], ITEMS)).collect()] == [(1, 2, 0, [])]
    assert find_contamination(table([], DOCS), table([(1, "a b")], ITEMS)).collect() == []


def test_documents_with_passages_are_dropped(table):
    docs = table([(1, "so a leaked item it is", None), (2, "clean", None), (3, None, None)], DOCS)
    kept = drop_contaminated(docs, table([(1, "leaked item")], ITEMS))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_no_python_in_the_plan(table, capsys):
    find_contamination(table([(1, "a b", None)], DOCS), table([(1, "a b")], ITEMS)).explain()
    assert "Python" not in capsys.readouterr().out
