"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Of the short phrases in a window
the one with the smallest hash stands for it, so equal windows have equal phrases.
Counting phrases, then the windows of those that recur, confirms which windows
recur. Their phrases are compiled into Aho-Corasick automata over words, in shards
of bounded size. All texts stream past the automata of the shards that they may
match; around each phrase found, the confirmed windows are what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quill.llm.storage import flagged, key_flags, small_side, written
from quill.llm.text_arrays import EXACT_SALT, PRIME, groups, hash_spans, mix, text_bytes, word_spans

WINDOW, PHRASE = 35, 8
#: Phrases and windows of an automaton's shard, and words that one task streams past it, about.
SHARD_PHRASES, SHARD_WINDOWS, PART_WORDS = 50_000, 2_000_000, 400_000
#: Longer runs of matching text are handed on in pieces.
PIECE_WORDS = 1 << 16
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: An automaton reads each word as three letters of an alphabet of 32, as it looks through a state's next letters one by one.
LETTERS = 3
CODES = [f"c{i}" for i in range(PHRASE * LETTERS // 8)]


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; its place doesn't matter."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    powers = np.full((2, len(words)), [[PRIME], [pow(PRIME, -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[0])])
    return mix((sums[size:] - sums[:-size]) * powers[1, : len(words) - size + 1])


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (a ufunc such as minimum) of each run of ``width`` values."""
    have = 1
    out = values
    while have < width:
        step = min(have, width - have)
        out = best(out[:-step], out[step:])
        have += step
    return out


class _Windows:
    """Words of some texts, and the hash and the phrase of each window; places count over all these texts."""

    def __init__(self, texts: pa.Array, window: int):
        data, at = text_bytes(texts)
        begins, ends = word_spans(data, at, NOT_SPACE)
        self.words = hash_spans(data, begins, ends, EXACT_SALT)
        self.offsets = np.searchsorted(begins, at)
        self.phrases = _run_hashes(self.words, PHRASE)
        hashes, smallest = _run_hashes(self.words, window), np.zeros(0, np.uint64)
        if len(hashes):
            smallest = _sliding(np.minimum, self.phrases, window - PHRASE + 1)
        self.text = np.repeat(np.arange(len(at) - 1), np.diff(self.offsets))
        self.starts = np.flatnonzero(np.arange(len(hashes)) + window <= self.offsets[1:][self.text[: len(hashes)]])
        self.hashes, self.phrase = hashes[self.starts], smallest[self.starts]
        inside = np.zeros(len(hashes), np.uint64)
        inside[self.starts] = self.phrase
        # A phrase stands for a window if the largest of the smallest ones around it is its own.
        around = np.concatenate([np.zeros(window - PHRASE, np.uint64), inside, np.zeros(window - PHRASE, np.uint64)])
        largest = _sliding(np.maximum, around, window - PHRASE + 1) if len(hashes) else inside
        self.chosen = np.flatnonzero(largest == self.phrases[: len(largest)]) if len(hashes) else np.zeros(0, np.int64)


def _codes(words: np.ndarray) -> np.ndarray:
    """Words as rows of letters: 15 bits of their hashes."""
    return (words[..., None] >> np.array([49, 54, 59], np.uint64) & np.uint64(31)).astype(np.uint8) + np.uint8(65)


def _recurring_phrases(texts: DataFrame, window: int) -> DataFrame:
    """``(phrase, c0, …)``: phrases that stand for windows and occur more than once, with their words' codes."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            found = _Windows(batch.column("text"), window)
            keys, first, n = np.unique(found.phrases[found.chosen], return_index=True, return_counts=True)
            codes = _codes(found.words[found.chosen[first][:, None] + np.arange(PHRASE)]).reshape(-1, PHRASE * LETTERS).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, codes.T.copy()), pa.array(n)], ["phrase", *CODES, "n"])

    found = texts.mapInArrow(phrases, f"phrase long, {', '.join(f'{c} long' for c in CODES)}, n long")
    return found.groupBy("phrase").agg(*(F.max(c).alias(c) for c in CODES), F.sum("n").alias("n")).where("n > 1").drop("n")


def _recurring_windows(texts: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """``(phrase, window, n)``: windows that occur more than once."""
    flags = texts.sparkSession.sparkContext.broadcast(key_flags(phrases, "phrase"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            found = _Windows(batch.column("text"), window)
            met = flagged(flags.value, found.phrase)
            yield pa.RecordBatch.from_pydict({"phrase": found.phrase[met].view(np.int64), "window": found.hashes[met].view(np.int64)})

    return texts.mapInArrow(windows, "phrase long, window long").groupBy("phrase", "window").agg(F.count("*").alias("n")).where("n > 1")


def _segments(texts: DataFrame, phrases: DataFrame, shards: int, window: int) -> DataFrame:
    """``(shard, k0, k1, spread, start, words)``: what the automata of a shard may match, as word hashes from word ``start`` on."""
    flags = texts.sparkSession.sparkContext.broadcast(key_flags(phrases, "phrase"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = 0
        for batch in groups(batches, "text"):
            found = _Windows(batch.column("text"), window)
            met = flagged(flags.value, found.phrase)
            starts, shard = found.starts[met], found.phrase[met].view(np.int64) % shards
            order = np.argsort(shard, kind="stable")
            starts, shard = starts[order], shard[order]
            text = found.text[starts]
            inside = starts - found.offsets[text]
            new = np.ones(len(starts), bool)
            new[1:] = (shard[1:] != shard[:-1]) | (text[1:] != text[:-1]) | (starts[1:] > starts[:-1] + window) | (inside[1:] // PIECE_WORDS != inside[:-1] // PIECE_WORDS)
            first = np.flatnonzero(new)
            ends = starts[np.append(first[1:], len(starts)) - 1] + window if len(first) else first
            words = pa.array([found.words[a:b].tobytes() for a, b in zip(starts[first], ends)], pa.binary())
            keys = [batch.column(k).take(pa.array(text[first])) for k in ("k0", "k1")]
            numbers = spread + np.arange(len(first))
            spread += len(first)
            yield pa.RecordBatch.from_arrays([pa.array(shard[first]), *keys, pa.array(numbers), pa.array(inside[first]), words], ["shard", "k0", "k1", "spread", "start", "words"])

    return texts.mapInArrow(segments, "shard long, k0 long, k1 long, spread long, start long, words binary")


def _pack(table: pa.Table) -> pa.Table:
    """One row with the codes of a shard's phrases, and its windows, sorted."""
    first = np.unique(table["phrase"].to_numpy(), return_index=True)[1]
    codes = np.stack([table[c].to_numpy()[first] for c in CODES], axis=1)
    windows = np.sort(_window_key(table["phrase"].to_numpy().view(np.uint64), table["window"].to_numpy().view(np.uint64)))
    blobs = [pa.array([x.tobytes()], pa.binary()) for x in (codes, windows)]
    return pa.table([table["shard"][:1], table["slice"][:1], *blobs], ["shard", "slice", "codes", "windows"])


def _window_key(phrase: np.ndarray, window: np.ndarray) -> np.ndarray:
    return mix(phrase) ^ window


def _locate(window: int):
    """For a cogroup of one shard's packed row and segments: the spans of words that confirmed windows cover."""

    def locate(known: pa.Table, segments: pa.Table) -> pa.Table:
        out = {name: [] for name in ("k0", "k1", "start", "stop")}
        if known.num_rows and segments.num_rows:
            known = known.to_pylist()[0]
            confirmed, codes = np.frombuffer(known["windows"], np.uint64), known["codes"].decode()
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for i in range(0, len(codes), PHRASE * LETTERS):
                automaton.add_word(codes[i : i + PHRASE * LETTERS])
            automaton.make_automaton()
            for batch in groups(iter(segments.to_batches()), "words", 8 << 20):
                parts = [np.frombuffer(w, np.uint64) for w in batch.column("words").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                ends = [at + end // LETTERS for at, p in zip(offsets.tolist(), parts) for end, _ in automaton.iter(_codes(p).tobytes().decode()) if end % LETTERS == LETTERS - 1]
                if not ends:
                    continue
                ends, words = np.array(ends), np.concatenate(parts)
                hashes, owner = _run_hashes(words, window), np.searchsorted(offsets, ends, "right") - 1
                phrases = _run_hashes(words, PHRASE)[ends - PHRASE + 1]  # different phrases can have equal letters
                starts = ends[:, None] - np.arange(PHRASE - 1, window)
                inside = (starts >= offsets[owner][:, None]) & (starts + window <= offsets[owner + 1][:, None])
                keys = _window_key(phrases[:, None], hashes[np.where(inside, starts, 0)])
                place = np.minimum(np.searchsorted(confirmed, keys), len(confirmed) - 1)
                starts = np.unique(starts[inside & (confirmed[place] == keys)])
                owner = np.searchsorted(offsets, starts, "right") - 1
                new = np.ones(len(starts), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (starts[1:] > starts[:-1] + window)
                first = np.flatnonzero(new)
                if len(first):
                    last, own = np.append(first[1:], len(starts)) - 1, owner[first]
                    begin = batch.column("start").to_numpy()[own] - offsets[own]
                    for name, values in zip(out, (batch.column("k0").to_numpy()[own], batch.column("k1").to_numpy()[own], starts[first] + begin, starts[last] + window + begin)):
                        out[name].append(values)
        return pa.table({name: pa.array(np.concatenate(values) if values else [], pa.int64()) for name, values in out.items()})

    return locate


def _text_keys(text: Column) -> list[Column]:
    return [F.xxhash64(F.lit(i), text).alias(f"k{i}") for i in range(2)]


def repeated_spans(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(k0, k1, spans)``: by hashes of a text, the spans of its words that lie in windows occurring more than once.

    Spans are ``(start, stop)`` in words from 0, sorted, and may touch or overlap.
    """
    if window <= PHRASE:
        raise ValueError(f"a window needs more than {PHRASE} words")
    spark = docs.sparkSession
    text = F.col(text).cast("string")
    texts = docs.select(*_text_keys(text), text.alias("text")).where("text is not null")
    phrases = written(spark, _recurring_phrases(texts.select("text"), window), "phrases")
    windows = written(spark, _recurring_windows(texts.select("text"), phrases, window), "windows")
    phrases = written(spark, phrases.join(windows.select("phrase").distinct(), "phrase"), "window_phrases")

    shards = max(1, -(-phrases.count() // SHARD_PHRASES))
    shard = F.pmod("phrase", F.lit(shards)).alias("shard")
    sizes = windows.groupBy(shard).agg(F.ceil(F.count("*") / SHARD_WINDOWS).alias("slices"), F.ceil(F.sum("n") / PART_WORDS).alias("parts"))
    sizes = small_side(written(spark, sizes, "shards"))
    known = windows.join(phrases, "phrase").withColumn("shard", shard).join(sizes, "shard").withColumn("slice", F.pmod("window", F.col("slices")))
    packed = known.select("shard", "slice", "phrase", "window", *CODES).groupBy("shard", "slice").applyInArrow(_pack, "shard long, slice long, codes binary, windows binary")
    packed = written(spark, packed, "automata").join(sizes, "shard").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    packed = packed.select("shard", "slice", "part", "codes", "windows")

    found = _segments(texts, phrases, shards, window).join(sizes, "shard").withColumn("part", F.pmod(F.col("spread") + F.shiftright("k0", 8), F.col("parts")))
    found = found.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "part", "k0", "k1", "start", "words")
    key = ["shard", "slice", "part"]
    spans = packed.groupBy(*key).cogroup(found.groupBy(*key)).applyInArrow(_locate(window), "k0 long, k1 long, start long, stop long")
    return spans.groupBy("k0", "k1").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed``: the text without words in passages that occur more than once.

    A word is removed if it lies in a run of ``window`` words that also starts
    anywhere else, in the same text or another; all occurrences go. Words are what
    ASCII white space separates, compared exactly, and the kept ones are joined by
    single spaces. Rows with equal texts are occurrences of their own. A null text
    has no words, and columns of the new names are replaced.
    """
    new = ["kept_text", "n_words", "n_removed"]
    kept = docs.select(*(c for c in docs.columns if c not in new))
    spans = small_side(written(docs.sparkSession, repeated_spans(docs, text, window), "repeated_spans"), 200_000)

    @F.arrow_udf("struct<kept_text: string, n_words: long, n_removed: long>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(texts, spans):
            words, out, at = (value.as_py() or "").encode().split(), [], 0  # splits bytes at ASCII white space only
            for span in own.as_py() or []:
                out += words[at : span["start"]]
                at = max(at, span["stop"])
            out += words[at:]
            rows.append((b" ".join(out).decode(), len(words), len(words) - len(out)))
        return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], new)

    keys = _text_keys(docs[text].cast("string"))
    joined = kept.withColumns({"_k0": keys[0], "_k1": keys[1]}).join(spans, (F.col("_k0") == spans.k0) & (F.col("_k1") == spans.k1), "left")
    joined = joined.withColumn("_removed", remove(kept[text].cast("string"), spans.spans))
    return joined.select(*(kept[c] for c in kept.columns), *(F.col(f"_removed.{c}") for c in new))
