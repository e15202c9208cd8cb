"""Document quality by a factorisation machine.

Features are hashed words, statistics of the text's structure in steps, and
metadata. Each has a weight and a short vector; every pair of features adds the
product of their vectors. The sum over all pairs is half of the squared sum less
the sum of squares, so a document costs time in proportion to its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quill.llm.text_arrays import groups, owners, sums_by_text, text_bytes, word_hashes

WORDS = 1 << 16  # hashed words
STEPS = 16
#: Labelled documents learned from, at most.
TRAINING_ROWS = 20_000
_STATISTICS = 12


@dataclass
class FactorisationMachine:
    """Bias, weight of each feature, and vector of each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each document before the logistic function. Every document has features."""
        scaled = self.vectors[index] * value[:, None]
        total = np.add.reduceat(scaled, offsets[:-1])
        squares = np.add.reduceat((scaled**2).sum(axis=1), offsets[:-1])
        return self.bias + np.add.reduceat(self.weights[index] * value, offsets[:-1]) + ((total**2).sum(axis=1) - squares) / 2


def _steps(share: np.ndarray) -> np.ndarray:
    return (np.sqrt(np.nan_to_num(share).clip(0, 1)) * (STEPS - 1)).round().astype(np.int64)


def features(texts: pa.Array, metadata: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of each text, and the texts' offsets."""
    data, at = text_bytes(texts)
    words, offsets = word_hashes(data, at)
    n, n_words = len(at) - 1, np.diff(offsets)
    size = np.maximum(np.diff(at), 1)
    share = lambda mask: sums_by_text(mask, at) / size
    space = (data == 32) | ((data >= 9) & (data <= 13))
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    mark = ~(letter | digit | space)
    again = np.zeros(len(data), bool)
    again[1:] = mark[1:] & (data[1:] == data[:-1])
    text_of = owners(offsets)
    keys, count = np.unique(text_of * WORDS + (words & np.uint64(WORDS - 1)).astype(np.int64), return_counts=True)
    text_of, distinct = keys // WORDS, np.bincount(keys // WORDS, minlength=n)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    some = np.maximum(n_words, 1)
    length = lambda x: np.minimum(np.log2(np.maximum(x, 0) + 1), STEPS - 1).astype(np.int64)
    table = [length(np.diff(at)), length(n_words), _steps(share(upper)), _steps(share(digit)), _steps(share(mark)), _steps(share(again)), _steps(share(space)),
             _steps(share(data >= 128)), _steps(share(data == 10) * 10), _steps(distinct / some), _steps(sums_by_text(repeats, offsets) / some), np.minimum(size / some, STEPS - 1).astype(np.int64)]
    table += [length(np.nan_to_num(column.cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False).astype(float), nan=-1, posinf=0)) for column in metadata]
    fixed = WORDS + np.arange(len(table)) * STEPS + np.stack(table, axis=1)

    value = np.log1p(count)
    value /= np.sqrt(np.bincount(text_of, value**2, n))[text_of] if len(value) else 1
    each = distinct + len(table)
    ends = np.concatenate([[0], np.cumsum(each)])
    index, values = np.empty(ends[-1], np.int64), np.empty(ends[-1])
    own = np.zeros(ends[-1], bool)
    own[(ends[:-1, None] + np.arange(len(table))).ravel()] = True
    index[own], values[own] = fixed.ravel(), 1 / np.sqrt(len(table))
    index[~own], values[~own] = keys % WORDS, value
    return index, values, ends


def train(index: np.ndarray, value: np.ndarray, offsets: np.ndarray, label: np.ndarray, n_features: int, dims: int = 8, epochs: int = 12, rate: float = 0.1, batch: int = 128) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; the same rows give the same machine."""
    random = np.random.default_rng(3)
    bias = np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5))
    machine = FactorisationMachine(float(bias), np.zeros(n_features), random.normal(0, 0.05, (n_features, dims)))
    seen_w, seen_v, n = np.full(n_features, 1e-2), np.full((n_features, dims), 1e-2), np.diff(offsets)
    for _ in range(epochs):
        order = random.permutation(len(label))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            ends = np.concatenate([[0], np.cumsum(n[rows])])
            at = np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], n[rows])
            i, x = index[at], value[at]
            error = 1 / (1 + np.exp(-machine.raw(i, x, ends).clip(-30, 30))) - label[rows]
            scaled = machine.vectors[i] * x[:, None]
            total = np.repeat(np.add.reduceat(scaled, ends[:-1]), n[rows], axis=0)
            by_row = np.repeat(error, n[rows]) * x
            by_feature = np.argsort(i, kind="stable")
            first = np.flatnonzero(np.diff(i[by_feature], prepend=-1))
            touched = i[by_feature][first]
            slope_w = np.add.reduceat(by_row[by_feature], first) + 1e-4 * machine.weights[touched]
            slope_v = np.add.reduceat((by_row[:, None] * (total - scaled))[by_feature], first) + 1e-4 * machine.vectors[touched]
            seen_w[touched] += slope_w**2
            seen_v[touched] += slope_v**2
            machine.weights[touched] -= rate * slope_w / np.sqrt(seen_w[touched])
            machine.vectors[touched] -= rate * slope_v / np.sqrt(seen_v[touched])
            machine.bias -= rate * 0.1 * error.mean()
    return machine


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn from ``docs (doc_id, text, metadata...)`` and ``labels (doc_id, label)``, where label 1 is good and 0 is not.

    At most ``rows`` labels, taken at random but always the same ones, are used.
    Without any, every document gets the score one half.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    names = [f"metadata{i}" for i in range(len(metadata))]
    sample = docs.select("doc_id", "text", *(F.col(c).alias(n) for c, n in zip(metadata, names))).join(F.broadcast(known), "doc_id")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "text"):
            index, value, ends = features(group.column("text"), [group.column(n) for n in names])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (index.astype(np.int32), value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), group.column("label"), *lists], ["doc_id", "label", "index", "value"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    table = sample.mapInArrow(collect, f"doc_id {kind}, label int, index array<int>, value array<float>").toArrow().sort_by("doc_id").combine_chunks()
    size = WORDS + (_STATISTICS + len(metadata)) * STEPS
    if not table.num_rows:
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, 1)))
    lists = table["index"].combine_chunks(), table["value"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy())])
    return train(lists[0].flatten().to_numpy().astype(np.int64), lists[1].flatten().to_numpy().astype(float), ends, table["label"].to_numpy().astype(float), size)


def score_quality(docs: DataFrame, machine: FactorisationMachine, metadata: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to ``docs``. A null text counts as an empty one."""
    shown = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts, *columns):
        import pandas as pd

        names = [str(i) for i in range(len(columns))]
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *(pa.array(c, pa.float64(), from_pandas=True) for c in columns)], ["text", *names])
        out = [shown.value.raw(*features(g.column("text"), [g.column(n) for n in names])) for g in groups(iter([batch]), "text")]
        return pd.Series(1 / (1 + np.exp(-np.concatenate(out).clip(-30, 30))) if out else [], dtype=float)

    return docs.withColumn("quality", score(F.col(text).cast("string"), *(F.col(c).cast("double") for c in metadata)))
