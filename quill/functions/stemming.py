"""Word stems by Porter's algorithm of 1980, for words written in a-z only."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Endings and what takes their place after a stem with at least one vowel-consonant group.
DERIVED_ENDINGS = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "abli": "able", "alli": "al",
    "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
    "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
}
ADJECTIVE_ENDINGS = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}

# Endings that go after a stem with at least two such groups; "ion" only after s or t.
LAST_ENDINGS = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def _sounds(word: str) -> str:
    """``v`` for each vowel and ``c`` for each consonant; y is a vowel after a consonant."""
    sounds = ""
    for letter in word:
        sounds += "v" if letter in "aeiou" or (letter == "y" and sounds.endswith("c")) else "c"
    return sounds


def _groups(word: str) -> int:
    """How often a consonant follows a vowel."""
    return _sounds(word).count("vc")


def _ends_short(word: str) -> bool:
    """True for an ending of consonant, vowel and consonant, the last not w, x or y."""
    return _sounds(word).endswith("cvc") and word[-1] not in "wxy"


def _ends_doubled(word: str) -> bool:
    return len(word) > 1 and word[-1] == word[-2] and _sounds(word).endswith("c")


def _without_ending(word: str, endings) -> tuple[str, str]:
    """The word cut before the longest of ``endings`` that it has, and that ending."""
    ending = max((e for e in endings if word.endswith(e)), key=len, default="")
    return word[: len(word) - len(ending)], ending


def _without_inflection(word: str) -> str:
    """The word without plural, past and -ing endings, and with a final y as i."""
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]
    stem, ending = _without_ending(word, ["eed", "ed", "ing"])
    if ending == "eed":
        word = stem + "ee" if _groups(stem) else word
    elif ending and "v" in _sounds(stem):
        if stem.endswith(("at", "bl", "iz")) or (_groups(stem) == 1 and _ends_short(stem)):
            word = stem + "e"
        elif _ends_doubled(stem) and stem[-1] not in "lsz":
            word = stem[:-1]
        else:
            word = stem
    if word.endswith("y") and "v" in _sounds(word[:-1]):
        word = word[:-1] + "i"
    return word


def stem(word: str) -> str:
    """The stem of a lower-case word; a word with other characters than a-z is its own stem."""
    if not re.fullmatch("[a-z]+", word):
        return word
    word = _without_inflection(word)
    for endings in (DERIVED_ENDINGS, ADJECTIVE_ENDINGS):
        start, ending = _without_ending(word, endings)
        if ending and _groups(start):
            word = start + endings[ending]
    start, ending = _without_ending(word, LAST_ENDINGS)
    if ending and _groups(start) > 1 and (ending != "ion" or start.endswith(("s", "t"))):
        word = start
    if word.endswith("e") and (_groups(word[:-1]) > 1 or (_groups(word[:-1]) == 1 and not _ends_short(word[:-1]))):
        word = word[:-1]
    if word.endswith("ll") and _groups(word) > 1:
        word = word[:-1]
    return word


@F.pandas_udf(StringType())
def stems(words: pd.Series) -> pd.Series:
    """:func:`stem` of each word of a column; meant for distinct words."""
    return words.map(stem, na_action="ignore")
