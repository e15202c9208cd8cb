"""Operators with exact results: plain versions on small rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quill.llm import chat, exact_search, mixing
from quill.llm.html_text import main_text


def test_main_text_leaves_out_what_stands_beside_the_article():
    long = "This is the text of the article and it is long enough to be decided by the rules on its own."
    page = f"""<html><head><title>T</title><script>if (a < b) "</p>"</script><style>p {{}}</style></head><body><header>Site</header>
      <nav><ul><li><a href="/x">The menu</a></ul></nav><div class="ad">Buy the thing that is in the shop and on the web for all of us to see.</div>
      <article><h1>A &amp; B</h1><p>{long}<p>Short.<br>one</p><form>Name <input></form><!-- no --><div id="comments"><p>{long}</p></div><p>{long}</article>
      <aside>{long}</aside><footer>&copy; x"""
    assert main_text(page) == "\n\n".join(["A & B", long, "Short. one", long])


LONG = "This is the text of the article and it is long enough to be decided by the rules on its own."


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar"><p>{LONG}</div>', f'<div class="no-sidebar"><div><p>{LONG}</div></div>',
    f'<div class="widget"><p>{LONG}</div>', f'<div id="search"><article><p>{LONG}</article></div>', f"<div class=comments><main><p>{LONG}</main></div>",
    f"<form action=x><nav>Menu</nav><div><p>{LONG}</div></form>", f"<article><a href=x>Another article</a></article><div><p>{LONG}</div>",
    f"<div class=comments><p>{LONG}</div>",
])
def test_an_article_is_found_wherever_it_stands(page):
    assert main_text(page) == LONG


@pytest.mark.parametrize("beside", [
    '<div class="sidebar">{}</div>', "<form action=x><p>{}</p></form>", '<div class="cookie-notice">{}</div>', '<div id="cookie-banner">{}</div>', '<ul class="comment-list"><li>{}</ul>',
    '<div class="ad-slot">{}</div>', '<div class="site-footer">{}</div>', '<section class="comments"><article class="comment"><p>{}</article></section>', '<article class="comment-body">{}</article>',
    "<aside><article>{}</article></aside>",
])
def test_what_surrounds_an_article_is_left_out(beside):
    other = beside.format("This is one more of the sentences that are on the page, and it is as long as a text of the article.")
    assert main_text(f"<article><p>{LONG}</article>{other}") == LONG == main_text(f"{other}<div class=has-comments><article class='post tag-newsletter'><p>{LONG}</article></div>")
    assert main_text(f"<article><p>{LONG}{other if 'article' not in beside else ''}</article>") == LONG


@pytest.mark.parametrize("page", [None, "", "<p>", "<!-- open", "<script>x", "<nav>menu", "<" * 50_000, '<a href="' * 5_000])
def test_pages_without_text(page):
    assert isinstance(main_text(page), str)


def test_short_blocks_go_with_the_nearest_decided_one():
    long = "This is a text that is long enough, and it has the words that are common in all of the texts."
    links = "<div><a href=x>All of it is a link</a></div>"
    assert main_text("<div>It is short</div>") == "It is short"
    assert main_text(f"<div>Menu</div>{links}<div>Title</div><div>{long}</div><div>End</div>{links}{links}") == f"Title\n\n{long}"


def test_each_source_stays_within_one_block_of_its_share():
    weights = {"a": 5, "b": 3, "c": 1.3, "d": 0.00123} | {f"small {i}": 0.0007 + i / 1e7 for i in range(1200)}
    total, n = sum(weights.values()), 30_000
    plan = mixing.plan_slots(weights, {name: int(w / total * n) + 2 for name, w in weights.items()})
    order = sorted((slot, name) for name, slots in plan.items() for slot in slots)[:n]
    assert [slot for slot, _ in order] == list(range(n))
    seen = Counter()
    for t, (_, name) in enumerate(order, 1):
        seen[name] += 1
        assert abs(seen[name] - weights[name] / total * t) < 1
        if t % 1000 == 0:
            assert all(abs(seen[s] - w / total * t) < 1 for s, w in weights.items())


def test_a_source_that_has_run_out_leaves_its_slots_empty():
    assert {name: list(slots) for name, slots in mixing.plan_slots({"a": 1, "b": 1}, {"a": 1, "b": 3}).items()} == {"a": [0], "b": [1, 2, 4]}


def test_mixing_keeps_every_document_and_follows_weights(table, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 100)  # so that a source is numbered in several buckets
    rows = [(i, None if i % 7 == 0 else "x", "big" if i % 3 else None, -1) for i in range(1500)]
    docs = table(rows, "doc_id long, text string, source string, mix_slot long")
    mixed = mixing.mix_sources(docs, {"big": 3, None: 1}, size=F.lit(1), block=10)
    order = mixed.orderBy("mix_slot", "mix_place", "doc_id").collect()
    assert sorted(r.doc_id for r in order) == list(range(1500))
    for n in range(10, 1300, 10):
        assert abs(sum(r.source == "big" for r in order[:n]) - n * 3 / 4) <= 10
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"big": 1})
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_only_maximal_conversations_are_rendered(table, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 2)
    turns = lambda conv, texts: [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]  # made-up chat turns
    rows = turns(1, "ab") + turns(2, "abcde") + turns(3, "abcde") + turns(4, "abx") + turns(5, "b") + turns(5, "b") + [(6, None, None, None), (None, 0, "user", "a")]
    found = chat.format_conversations(table(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in found] == [(2, 0, 2), (2, 1, 2), (2, 2, 1), (4, 0, 2), (4, 1, 1), (5, 0, 1), (6, 0, 1)]
    assert found[0].text == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>"
    assert found[-1].text == "<|im_start|>unknown\n<|im_end|>"
    assert chat.format_conversations(table([], "conv_id long, turn long, role string, text string")).collect() == []


def test_nearest_vectors_match_a_full_sort(table, monkeypatch):
    monkeypatch.setattr(exact_search, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 10)
    values = np.random.default_rng(1).normal(0, 0.3, (200, 4)).astype(np.float32)
    values[50:90] = values[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (910, [1.0, None, 0.0, 0.0]), (920, [float("nan")] * 4), (930, [float("inf")] * 4), (940, []), (950, [0.5, 0.5]), (951, [1.0, 0.0])]
    found = exact_search.nearest_by_product(table(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0)
    whole = np.floor(256 * values.astype(float))
    expected = [(950, 1, 951, 128 * 256)]
    for q in range(0, 200, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert exact_search.nearest_by_product(table([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []
