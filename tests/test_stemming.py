"""Stems against published examples, and the stemmed search against a plain loop over all lines."""

import re

import pytest
from quill.functions.stemming import stem
from quill.operators.text import split_lines

EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi",
    "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration", "conformabli": "conform",
    "vietnamization": "vietnam", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "electrical": "electr", "hopeful": "hope", "goodness": "good", "adjustable": "adjust", "replacement": "replac",
    "adoption": "adopt", "communion": "communion", "probate": "probat", "rate": "rate", "cease": "ceas",
    "controlling": "control", "roll": "roll", "generalizations": "gener", "oscillators": "oscil",
    "apologi": "apologi", "syzygy": "syzygi", "is": "i", "s": "", "": "", "don't": "don't", "naïves": "naïves",
}


@pytest.mark.parametrize("word", EXAMPLES)
def test_stem(word):
    assert stem(word) == EXAMPLES[word]


def by_hand(lines, query):
    def terms(text):
        found = re.findall(r'[^\[\]\\/+*\-_.,:;!?()<>"{} \t\n\r]+', text)
        return {t for t in found if len(t) >= 3 and "a" <= t[0] <= "z"}

    wanted = {stem(w) for w in terms(query.lower())}
    for line in lines:
        forms = sorted(t for t in terms(line.line_text) if stem(t) in wanted)
        if wanted and {stem(t) for t in forms} == wanted:
            yield line.path, line.doc, line.line_no, forms, line.line_text
