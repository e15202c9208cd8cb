"""The trie of conversations against one built by hand-written loops."""

import hashlib
import random
from collections import defaultdict

import pytest

from quill.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, ids):
    """Nodes by conversation and depth, from all prefixes of all conversations."""
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    own = defaultdict(list)
    for row in sorted((r for r in turns if r[0] is not None), key=key):
        own[row[0]].append((row[2] or "", row[3] or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted({*own, *ids}):
        for d in range(len(own[c]) + 1):
            members[tuple(own[c][:d])].add(c)
        ends[tuple(own[c])].append(str(c))
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
    return out


def made_up_turns(n, seed):
    """Made-up chats, many with the same beginnings."""
    pick = random.Random(seed)
    rows = [(c, t, pick.choice(["user", None]), pick.choice(["yes", "nö", None, ""])) for c in range(n) for t in range(pick.randrange(6))]
    rows += [(c, t, "user", f"only here {c} {t}") for c in range(0, n, 3) for t in range(6, 10)]
    rows += [(c, t, "user", "often repeated") for c in range(n, 2 * n) for t in (1, 2)]
    return rows + [(1, None, "system", "first"), (1, 2, "user", "yes"), (1, 2, "user", "yes"), (None, 1, "user", "nobody's")]


@pytest.mark.parametrize("most_cells", [1 << 24, 1 << 12, 8])
def test_trie_against_plain_loops(table, most_cells):
    rows, ids = made_up_turns(60, 4), [3000, 3001, 5]
    turns = table([(*r, "old") for r in rows], SCHEMA).repartition(3)
    found = prefix_trie(turns, table([(i,) for i in ids], "conv_id long"), most_cells).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(rows, ids)
    assert len(found) == len(plain_trie(rows, ids))


@pytest.mark.parametrize("most_cells", [64, 256])
def test_turns_after_a_beginning_that_occurs_once(table, most_cells):
    """Made-up chats so long that the sketch proves some of their beginnings to occur once, but not all that follow."""
    rows = [(c, t, "user", f"{c % 20 if t < 2 else c} {t}") for c in range(30) for t in range(8)]
    found = prefix_trie(table([(*r, "old") for r in rows], SCHEMA), most_cells=most_cells).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(rows, [])


def test_no_conversations(table):
    assert prefix_trie(table([], SCHEMA)).collect() == []
    only = prefix_trie(table([], SCHEMA), table([(7,)], "conv_id int")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 1, 0, 1, 0)]
