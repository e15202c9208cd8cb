"""Texts of an Arrow batch as numpy arrays: bytes, words and shingles.

A word is a run of ASCII letters, digits or non-ASCII characters; A-Z count as
a-z. Words are 64-bit hashes, the same in every process. Nulls are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; only a longer single text goes beyond it.
GROUP_BYTES = 1 << 20
#: Bytes hashed at once, which bounds the tables of powers.
PIECE = 1 << 18
PRIME = 0x9E3779B97F4A7C15

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
#: Values of bytes in hashes: each its own, or A-Z as a-z.
EXACT_SALT = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_SALT = EXACT_SALT[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWER = _powers(PRIME, PIECE + 1)
_INVERSE = _powers(pow(PRIME, -1, 1 << 64), PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def groups(batches: Iterator[pa.RecordBatch], text: str, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes at most."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts, and where each text starts (and the last ends)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; none reaches over the end of a text."""
    inside = word_byte[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, salt: np.ndarray = _SALT) -> np.ndarray:
    """Hash of each span of bytes, in order and apart from each other."""
    out = np.empty(len(begins), np.uint64)
    done = 0
    while done < len(begins):
        start = begins[done]
        stop = max(done + 1, int(np.searchsorted(ends, start + PIECE, "right")))
        out[done:stop] = _piece(data[start : ends[stop - 1]], begins[done:stop] - start, ends[done:stop] - start, salt)
        done = stop
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (and the last end)."""
    begins, ends = word_spans(data, offsets)
    return hash_spans(data, begins, ends), np.searchsorted(begins, offsets)


def piece_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, with words cut into pieces of ``size`` bytes; a word's first piece differs from the same bytes further in."""
    begins, ends = word_spans(data, offsets)
    count = -(-(ends - begins) // size)
    first = np.cumsum(count) - count
    inside = np.arange(count.sum()) - np.repeat(first, count)
    cuts = np.repeat(begins, count) + inside * size
    hashes = hash_spans(data, cuts, np.minimum(cuts + size, np.repeat(ends, count)))
    return mix(hashes + (inside > 0).astype(np.uint64)), np.searchsorted(cuts, offsets)


def _piece(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, salt: np.ndarray) -> np.ndarray:
    if len(data) > PIECE:  # one very long word
        parts = [_piece(data[i : i + PIECE], np.array([0]), np.array([len(data[i : i + PIECE])]), salt)[0] for i in range(0, len(data), PIECE)]
        return np.array([sum(int(p) * pow(PRIME, i, 1 << 64) for i, p in enumerate(parts)) % (1 << 64)], np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(salt[data] * _POWER[: len(data)], out=sums[1:])
    return (sums[ends] - sums[begins]) * _INVERSE[begins]


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values; texts may have none."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype != bool else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def owners(offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words; a shorter text with words is one shingle."""
    n = np.diff(offsets)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    ends = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[:-1], count)
    last = np.repeat(offsets[1:], count)
    out = np.zeros(ends[-1], np.uint64)
    for i in range(size):
        there = at + i < last
        out = out * np.uint64(PRIME) + np.where(there, hashes[np.minimum(at + i, max(len(hashes) - 1, 0))], np.uint64(0)) if len(hashes) else out
    return mix(out), ends
