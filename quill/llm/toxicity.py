"""Toxicity by two class-conditional Kneser-Ney language models.

One bigram model is counted on toxic, one on ordinary documents. Both back off
to how many different words a word follows, first in their own class and then in
both together, so expressions that are rare in one class are judged alike. The
discount of a pair depends on how often both classes have it: rare ones pass their
whole count to those shared counts. Words are
cut into pieces, which compounds and inflected forms share. A passage's score is the difference of its log-likelihoods per word; a document's
probability follows from its strongest passage and from all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quill.llm.storage import small_side, written
from quill.llm.text_arrays import groups, piece_hashes, sums_by_text, text_bytes

#: Bytes of a piece. What is called a word below is one piece.
PIECE_BYTES = 4
#: Pairs up to this count are discounted wholly.
RARE_PAIR = 4
#: Words and pairs, the most frequent ones, that are sent to all workers. Texts are joined with the others.
COMMON_ROWS = 2_000_000
#: Bits, by hash, that tell workers which words and pairs the table of the others can't have; a power of two.
FILTER_BITS = 1 << 27
PASSAGE = 2
#: Labelled documents that the probabilities are fitted on, at most.
CALIBRATION_ROWS = 20_000
CLASSES = ("toxic", "ordinary")
#: What is known of a word (its share after an unknown word, the weight of that share after this word, how many words follow it) or, with a word before, of a pair (its discounted count).
VALUES = [f"{c}{of}" for of in ("", "_backoff", "_from") for c in CLASSES]


@dataclass
class Counts:
    """Sorted keys of words and pairs with their ``VALUES``."""

    words: np.ndarray
    of_words: np.ndarray
    pairs: np.ndarray
    of_pairs: np.ndarray


@dataclass
class ToxicityModel:
    """Common words and pairs, the table of all others, and the values of words that no labelled text has."""

    common: Counts
    rare: DataFrame
    rare_bits: np.ndarray
    unknown: np.ndarray
    weights: np.ndarray


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before << np.uint64(32) ^ word


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of words, the piece before each (0 at the start of a text), and the texts' offsets."""
    words, offsets = piece_hashes(*text_bytes(texts), PIECE_BYTES)
    words = np.maximum(words >> np.uint64(32), np.uint64(1))  # half a hash is enough for so short pieces, and a pair fits one long
    before = np.concatenate([[np.uint64(0)], words[:-1]]) if len(words) else words
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    return words, before, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, "text", 4 << 20):
        words, before, offsets = _tokens(batch.column("text"))
        toxic = np.repeat(batch.column("label").to_numpy(zero_copy_only=False) == 1, np.diff(offsets))
        pairs, at = np.unique(_pair(before, words), return_inverse=True)
        counts = [np.bincount(at[own], minlength=len(pairs)) for own in (toxic, ~toxic)]
        yield pa.RecordBatch.from_pydict({"pair": pairs.view(np.int64), "toxic": counts[0], "ordinary": counts[1]})


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _counts(rows: pa.Table | pa.StructArray) -> Counts:
    """From rows ``(before, word, *VALUES)``; those of words have 0 as the word before."""
    column = (lambda name: rows.column(name).to_numpy()) if isinstance(rows, pa.Table) else (lambda name: rows.field(name).to_numpy(zero_copy_only=False))
    before, words = (column(name).astype(np.int64).view(np.uint64) for name in ("before", "word"))
    values = np.stack([column(name) for name in VALUES], axis=1).astype(np.float32)
    lone = before == 0
    keys, at = np.unique(words[lone], return_index=True)
    pairs, pairs_at = np.unique(_pair(before, words)[~lone], return_index=True)
    return Counts(keys, values[lone][at], pairs, values[~lone][pairs_at, :2])


def _bits(rows: DataFrame) -> np.ndarray:
    """A bit for each hash of ``rows (before, word)``, as 64-bit values."""
    rows = rows.select(F.expr(f"(before ^ word) & {FILTER_BITS - 1}L").alias("bit"))
    found = rows.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()  # FILTER_BITS / 64 rows at most
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint64)


def _may_have(bits: np.ndarray, before: np.ndarray, words: np.ndarray) -> np.ndarray:
    bit = (before ^ words) & np.uint64(FILTER_BITS - 1)
    return (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def text_features(texts: pa.Array, parts: list[Counts], unknown: np.ndarray) -> np.ndarray:
    """Per text: the log-likelihood difference per word of its strongest passage, and of all its words."""
    words, before, offsets = _tokens(texts)
    known, at = np.unique(words, return_inverse=True)
    of_words, of_pairs = np.tile(unknown, (len(known), 1)), np.zeros((len(words), 2))
    keys = _pair(before, words)
    for part in parts:
        for wanted, own, values, out in ((known, part.words, part.of_words, of_words), (keys, part.pairs, part.of_pairs, of_pairs)):
            place, there = _lookup(own, wanted)
            out[there] = values[place[there]]
    last = np.tile([1.0, 1.0, 0.0, 0.0], (len(words), 1))  # backoff and followers of the word before
    last[1:] = of_words[at[:-1], 2:]
    last[before == 0] = [1, 1, 0, 0]
    share = last[:, :2] * of_words[at, :2] + np.where(last[:, 2:] > 0, of_pairs / np.maximum(last[:, 2:], 1), 0)
    gain = np.log(share[:, 0]) - np.log(share[:, 1])
    sums = np.concatenate([[0.0], np.cumsum(gain)])
    n = np.diff(offsets)
    ends = np.minimum(np.arange(len(words)) + PASSAGE, np.repeat(offsets[1:], n))
    starts = np.maximum(ends - PASSAGE, np.repeat(offsets[:-1], n))
    out = np.zeros((len(n), 2))
    some = n > 0
    if some.any():
        out[some, 0] = np.maximum.reduceat((sums[ends] - sums[starts]) / (ends - starts), offsets[:-1][some])
        out[some, 1] = sums_by_text(gain, offsets)[some] / n[some]
    return out


def _with_features(docs: DataFrame, model: ToxicityModel, text: str, name: str) -> DataFrame:
    """Add the ``text_features`` of each text as the array ``name``.

    The words and pairs of texts that are not common are joined with the table
    of the rare ones, once for each group of texts; what is found goes back to its texts.
    """
    spark = docs.sparkSession
    shown = spark.sparkContext.broadcast((model.common, model.unknown))
    bits = spark.sparkContext.broadcast(model.rare_bits) if model.rare_bits.any() else None

    def not_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shown.value[0]
        for batch in groups(batches, "text", 4 << 20):
            words, before, offsets = _tokens(batch.column("text"))
            own = np.repeat(batch.column("text_key").to_numpy(), np.diff(offsets))
            lone = _may_have(bits.value, np.zeros_like(words), words) & ~_lookup(common.words, words)[1]
            paired = (before != 0) & _may_have(bits.value, before, words) & ~_lookup(common.pairs, _pair(before, words))[1]
            before = np.concatenate([np.zeros(lone.sum(), np.uint64), before[paired]])
            words, own = (np.concatenate([x[lone], x[paired]]) for x in (words, own))
            order = np.lexsort((own, words, before))
            before, words, own = before[order], words[order], own[order]
            new = np.ones(len(words), bool)
            new[1:] = (before[1:] != before[:-1]) | (words[1:] != words[:-1])
            single = new.copy()
            single[1:] |= own[1:] != own[:-1]
            starts = np.append(np.flatnonzero(new[single]), single.sum()).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"before": before[new].view(np.int64), "word": words[new].view(np.int64), "text_keys": pa.ListArray.from_arrays(starts, own[single])})

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array, rare: pa.Array) -> pa.Array:
        out = [np.zeros((0, 2))]
        for batch in groups(iter([pa.RecordBatch.from_arrays([texts, rare], ["text", "rare"])]), "text"):
            common, unknown = shown.value
            out.append(text_features(batch.column("text"), [common, _counts(batch.column("rare").flatten())], unknown))
        values = np.concatenate(out)
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 2, dtype=np.int32), values.ravel())

    if bits is None:
        known = F.lit(None).cast(f"array<struct<before: long, word: long, {', '.join(f'{v}: float' for v in VALUES)}>>")
        return docs.select(*(docs[c] for c in docs.columns if c != name), features(docs[text].cast("string"), known).alias(name))
    texts = docs.select(F.xxhash64(F.col(text).cast("string")).alias("text_key"), F.col(text).cast("string").alias("text"))
    wanted = texts.mapInArrow(not_common, "before long, word long, text_keys array<long>")
    found = wanted.join(model.rare, ["before", "word"]).select(F.explode("text_keys").alias("text_key"), "before", "word", *VALUES).distinct()
    found = written(spark, found.groupBy("text_key").agg(F.collect_list(F.struct("before", "word", *VALUES)).alias("rare")), "rare_words")
    joined = docs.join(found, F.xxhash64(docs[text].cast("string")) == found["text_key"], "left")
    return joined.select(*(docs[c] for c in docs.columns if c != name), features(docs[text].cast("string"), found["rare"]).alias(name))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all of ``labelled (doc_id, text, label)``, where label 1 is toxic and 0 is not; others take no part.

    A quarter of the documents, up to ``CALIBRATION_ROWS`` of them, is not
    counted but used to turn scores into probabilities.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("label in (0, 1)")
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    pairs = labelled.where(~apart).select("text", "label").mapInArrow(_count, "pair long, toxic long, ordinary long")
    pairs = written(spark, pairs.groupBy("pair").agg(*(F.sum(c).alias(c) for c in CLASSES)), "word_pairs")
    pairs = pairs.select(F.shiftrightunsigned("pair", 32).alias("before"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("word"), *CLASSES)
    totals = pairs.agg(*(F.count_if(F.col(c) == n).alias(f"{c}{n}") for c in CLASSES for n in (1, 2)), *(F.count_if(F.col(c) > 0).alias(f"{c}_pairs") for c in CLASSES), F.count("*").alias("pairs")).first()
    n_pairs = [float(max(totals[f"{c}_pairs"], 1)) for c in CLASSES]
    discount = [min(max(totals[f"{c}1"] / max(totals[f"{c}1"] + 2 * totals[f"{c}2"], 1), 0.1), 0.95) for c in CLASSES]

    rare_pair = F.col("toxic") + F.col("ordinary") <= RARE_PAIR
    lost = {c: F.when(rare_pair, F.col(c)).otherwise(F.least(F.col(c), F.lit(d))) for c, d in zip(CLASSES, discount)}
    after = pairs.groupBy("word").agg(*(F.sum(c).alias(c) for c in CLASSES), *(F.count_if(F.col(c) > 0).alias(f"{c}_after") for c in CLASSES), F.count("*").alias("after"))
    followed = pairs.groupBy(F.col("before").alias("word")).agg(*(F.sum(c).alias(f"{c}_from") for c in CLASSES), *(F.sum(lost[c]).alias(f"{c}_lost") for c in CLASSES))
    words = written(spark, after.join(followed, "word", "left").na.fill(0), "words")
    n_own = words.agg(*(F.count_if(F.col(f"{c}_after") > 0) for c in CLASSES)).first()
    left = [d * max(own, 1) / n for d, own, n in zip(discount, n_own, n_pairs)]  # what the discounts leave to the shared counts
    n_shared = float(max(totals["pairs"], 1))

    met = F.col("toxic") + F.col("ordinary")
    pairs = pairs.where(~rare_pair & (F.col("before") != 0))
    every = pairs.select(met.alias("met")).unionByName(words.select(met.alias("met")))
    n_known = every.count()
    rarer = -1 if n_known <= COMMON_ROWS else every.agg(F.percentile_approx("met", 1 - COMMON_ROWS / n_known)).first()[0]
    common = (met > rarer).alias("common")
    of_word, of_pair = [], []
    for c, d, rest, n in zip(CLASSES, discount, left, n_pairs):
        of_word.append((F.greatest(F.col(f"{c}_after") - d, F.lit(0.0)) / n + rest * (F.col("after") - 0.5) / n_shared).alias(c))
        of_pair.append((F.col(c) - lost[c]).alias(c))
    of_word += [F.when(F.col(f"{c}_from") > 0, F.col(f"{c}_lost") / F.col(f"{c}_from")).otherwise(1.0).alias(f"{c}_backoff") for c in CLASSES]
    of_word += [F.col(f"{c}_from").cast("double").alias(f"{c}_from") for c in CLASSES]
    known = words.select(F.lit(0).cast("long").alias("before"), "word", *of_word, common)
    known = known.unionByName(pairs.select("before", "word", *of_pair, *(F.lit(0.0).alias(v) for v in VALUES[2:]), common))
    known = known.select("before", "word", *(F.col(v).cast("float").alias(v) for v in VALUES), "common")
    unknown = np.array([sum(left) / 2 * 0.5 / n_shared] * 2 + [1, 1, 0, 0])
    rare = known.where("not common").drop("common")
    model = ToxicityModel(_counts(known.where("common").drop("common").toArrow()), rare, _bits(rare), unknown, np.zeros(3))

    sample = labelled.where(apart).select("text", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id", F.lit(1)).alias("order"))
    sample = sample.where(F.col("order") < _share_below(sample, CALIBRATION_ROWS)).select("text", "label")
    sample = _with_features(sample, model, "text", "features").select("label", F.col("features")[0].alias("strongest"), F.col("features")[1].alias("whole")).toPandas()
    x = np.column_stack([np.ones(len(sample)), sample.strongest, sample.whole])
    model.weights = fit_logistic(x.astype(float), sample.label.to_numpy(float))
    return model


def _share_below(rows: DataFrame, most: int) -> int:
    """A limit for the random ``order`` below which about ``most`` rows lie."""
    n = rows.count()
    return (1 << 63) - 1 if n <= most else int(((most / n) - 0.5) * 2**64)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; constant when there is only one class."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step.clip(-5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``. Texts without words, and nulls, get what a text without evidence has."""
    constant, strongest, whole = map(float, model.weights)
    found = _with_features(docs, model, text, "toxicity")
    return found.withColumn("toxicity", 1 / (1 + F.exp(-(constant + strongest * F.col("toxicity")[0] + whole * F.col("toxicity")[1]))))


def with_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, text, label)`` of the documents that have that label."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label is not null")
    return docs.select("doc_id", "text").join(small_side(known), "doc_id")
