import re

import numpy as np
import pyarrow as pa

from quill.llm import text_arrays as arrays

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
TEXTS = ["The cat, the CAT", None, "", "...", "one", "Été 42x", "end" * 200_000, "a b", "b a", "tail"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_and_their_hashes_match_a_plain_split():
    hashes, offsets = arrays.word_hashes(*arrays.text_bytes(pa.array(TEXTS)))
    words = [WORD.findall(lowered(t)) for t in TEXTS]
    assert np.diff(offsets).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_groups_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(TEXTS)})
    parts = list(arrays.groups(iter([batch]), "text", 10))
    assert len(parts) > 3
    assert [t for p in parts for t in p.column(0).to_pylist()] == TEXTS


def test_shingles_of_short_and_long_texts():
    hashes, offsets = arrays.word_hashes(*arrays.text_bytes(pa.array(["a b c d", "b c d", "", "a", "x a b c"])))
    grams, ends = arrays.shingles(hashes, offsets, 3)
    sets = [set(grams[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
    assert [len(s) for s in sets] == [2, 1, 0, 1, 2]
    assert sets[1] < sets[0] and len(sets[0] & sets[4]) == 1


def test_pieces_tell_word_starts_from_insides():
    hashes, offsets = arrays.piece_hashes(*arrays.text_bytes(pa.array(["abcdefgh", "efgh", "abcd"])), 4)
    assert np.diff(offsets).tolist() == [2, 1, 1]
    assert hashes[0] == hashes[3] and hashes[1] != hashes[2]
