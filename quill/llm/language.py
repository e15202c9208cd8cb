"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds
(multiplies) its letters' vectors, each rotated by its place; a text's vector
bundles (adds) those of its n-grams, and a language's prototype bundles its
documents' vectors, each brought to length one. A document gets the language
whose prototype has the highest cosine with it.

A text's vector is linear in its n-gram counts, so its products with the
prototypes are summed n-gram by n-gram and no vector per document is kept. Its
length is taken as that of as many independent vectors: sqrt(dims * sum(count^2)).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quill.llm.text_arrays import groups, mix, owners, sums_by_text

UNDETERMINED = "und"
NGRAM = 3
#: N-gram vectors, and bytes of text, handled at once.
STEP = 512
TEXT_BYTES = 1 << 19
_LETTER: list[np.ndarray] = []


@dataclass
class LanguageProfiles:
    """Language names and their prototypes, one row each, of length one."""

    languages: list[str]
    prototypes: np.ndarray


def _letters() -> np.ndarray:
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


def letter_vectors(codes: np.ndarray, dims: int) -> np.ndarray:
    """The random vector of each code point, always the same."""
    words = mix(codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, dims // 64 + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return (np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1).astype(np.int8) * 2 - 1).reshape(len(codes), dims)


def _distinct(keys: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys below ``bound``, each key's place among them, and their counts; by table unless that were large."""
    if bound > 1 << 22:
        return np.unique(keys, return_inverse=True, return_counts=True)
    count = np.bincount(keys, minlength=1)
    values = np.flatnonzero(count)
    place = np.zeros(len(count), np.int32)
    place[values] = np.arange(len(values))
    return values, place[keys], count[values]


def ngram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams as rows of code points, and the counts by text: (ngrams, text, ngram, count, letters by text).

    Runs of other characters count as one space, also around the text.
    """
    lowered = [" " + (t or "").lower() + " " for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in lowered])])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[codes]
    n_letters = sums_by_text(is_letter, offsets)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    keep[offsets[:-1]] = True
    text_of = owners(offsets)[keep]
    codes = np.where(is_letter, codes, 32)[keep]
    alphabet, codes, _ = _distinct(codes, 0x110000)
    size = len(alphabet)
    same = text_of[NGRAM - 1 :] == text_of[: 1 - NGRAM]
    key = np.zeros(len(same), np.int64)
    for i in range(NGRAM):
        key = key * size + codes[i : len(codes) - NGRAM + 1 + i]
    key, text_of = key[same], text_of[NGRAM - 1 :][same]
    distinct, index, _ = _distinct(key, size**NGRAM)
    n = max(len(distinct), 1)
    pairs, _, count = _distinct(text_of * n + index, len(texts) * n)
    ngrams = np.stack([alphabet[distinct // size ** (NGRAM - 1 - i) % size] for i in range(NGRAM)], axis=1)
    return ngrams, pairs // n, pairs % n, count.astype(np.float64), n_letters


def ngram_vectors(ngrams: np.ndarray, dims: int) -> np.ndarray:
    """Letters' vectors, rotated by their place and multiplied."""
    alphabet, codes = np.unique(ngrams, return_inverse=True)
    letters, codes = letter_vectors(alphabet, dims), codes.reshape(ngrams.shape)
    out = letters[codes[:, -1]]
    for i in range(NGRAM - 1):
        out = out * np.roll(letters, NGRAM - 1 - i, axis=1)[codes[:, i]]
    return out.astype(np.float32)


def _lengths(text: np.ndarray, count: np.ndarray, n: int, dims: int) -> np.ndarray:
    return np.sqrt(np.maximum(np.bincount(text, count**2, n), 1) * dims)


def _in_steps(ngrams: np.ndarray, dims: int) -> Iterator[tuple[slice, np.ndarray]]:
    """N-gram vectors, a bounded number at a time."""
    for start in range(0, len(ngrams), STEP):
        part = slice(start, start + STEP)
        yield part, ngram_vectors(ngrams[part], dims)


def fit_profiles(docs: DataFrame, text: str = "text", language: str = "lang", dims: int = 2048) -> LanguageProfiles:
    """Learn one prototype for each language in ``docs``.

    Rows without language take no part; texts without a letter add nothing. All
    rows are used. Each partition sends one sum per language; the prototypes on
    the driver take ``dims`` numbers a language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in groups(batches, "text", TEXT_BYTES):
            languages = np.array(batch.column("language").to_pylist(), object)
            ngrams, at, ngram, count, letters = ngram_counts(batch.column("text").to_pylist())
            weight = count / _lengths(at, count, len(letters), dims)[at] * (letters > 0)[at]
            for name in set(languages):
                own = (languages == name)[at]
                total = np.bincount(ngram[own], weight[own], len(ngrams))
                sums.setdefault(name, np.zeros(dims))
                for part, vectors in _in_steps(ngrams, dims):
                    sums[name] += total[part] @ vectors
        if sums:
            yield pa.RecordBatch.from_pydict({"language": list(sums), "vector": [v.tolist() for v in sums.values()]})

    learn = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).where("language is not null")
    parts = learn.mapInArrow(bundle, "language string, vector array<double>")
    totals = parts.select("language", F.posexplode("vector").alias("place", "value")).groupBy("language", "place").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for row in totals.toLocalIterator():
        found.setdefault(row.language, np.zeros(dims))[row.place] = row.value
    names = sorted(name for name, v in found.items() if v.any())
    prototypes = np.array([found[n] / np.linalg.norm(found[n]) for n in names]).reshape(len(names), dims)
    return LanguageProfiles(names, prototypes.astype(np.float32))


def identify_language(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the cosine, 0 to 1) to ``docs``.

    A text that is null or has no letter gets ``und`` and 0, as do all texts
    where no language was learned; ties go to the first language by name.
    Columns of these names that ``docs`` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("struct<language: string, score: double>")
    def predict(texts):
        import pandas as pd

        model = shared.value
        dims = model.prototypes.shape[1]
        names, scores = [], []
        for batch in groups(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]), "text", TEXT_BYTES):
            if not model.languages:
                names += [UNDETERMINED] * batch.num_rows
                scores += [0.0] * batch.num_rows
                continue
            ngrams, at, ngram, count, letters = ngram_counts(batch.column(0).to_pylist())
            product = np.zeros((len(ngrams), len(model.languages)))
            for part, vectors in _in_steps(ngrams, dims):
                product[part] = vectors @ model.prototypes.T
            sums = np.stack([np.bincount(at, count * product[ngram, k], len(letters)) for k in range(product.shape[1])], axis=1)
            cosine = sums / _lengths(at, count, len(letters), dims)[:, None]
            best = cosine.argmax(axis=1)
            names += [model.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
            scores += np.where(letters > 0, cosine.max(axis=1).clip(0, 1), 0.0).tolist()
        return pd.DataFrame({"language": names, "score": scores})

    # Not deterministic to the optimizer, which would else predict anew in each filter and column that uses the result.
    found = docs.withColumn("lang_pred", predict.asNondeterministic()(F.col(text).cast("string")))
    return found.withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.language"))
