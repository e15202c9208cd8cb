"""Find secrets in texts: fixed patterns, and a small character network for the rest.

The patterns find assignments to secret-like names, access keys and hexadecimal
digests. The network reads every token that is no plain word, those of the
patterns too, together with the text around it. It is trained on findings labelled by the
patterns or by people, and its threshold is the highest one that still finds a
given share of the known secrets it was not trained on.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"""[^\s"'`<>()\[\]{},;]{5,}[^\s"'`<>()\[\]{},;.:]""")
#: Letters from which even a token written like a word is read.
LONG_WORD = 16
BEFORE, INSIDE, AFTER = 24, 48, 8
FILTERS, REACH = 24, 5
#: Findings learned from, at most.
TRAINING_ROWS = 6_000
SPANS = "array<struct<start: long, end: long, kind: string, value_start: long>>"


@dataclass
class SecretNetwork:
    """One convolution over characters, the highest answer of each filter, and a weighted sum."""

    filters: np.ndarray  # place in the filter, character, filter
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    threshold: float = 0.5

    def answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer, and where it is."""
        width = codes.shape[1] - REACH + 1
        found = sum(self.filters[i][codes[:, i : i + width]] for i in range(REACH)) + self.shift
        at = found.argmax(axis=1)
        return np.take_along_axis(found, at[:, None], axis=1)[:, 0], at

    def probability(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.answers(codes[i : i + 512])[0], 0) @ self.weights for i in range(0, len(codes), 512)]
        return 1 / (1 + np.exp(-(self.scale * (np.concatenate(parts) + self.bias)).clip(-30, 30))) if parts else np.zeros(0)


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """``(start, end, kind, start of the secret itself)`` of what the fixed patterns find."""
    out = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        out += [(m.start(), m.end(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), m.end(), "access", m.start()) for m in _ACCESS.finditer(text)]
    out += [(m.start(), m.end(), "hex", m.start()) for m in _HEX.finditer(text)]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens of six characters or more, but for numbers, which have no letter, and words: letters in the usual case, fewer than ``LONG_WORD`` or not all ASCII."""
    usual = lambda t: t[1:] in (t[1:].lower(), t[1:].upper()) and (len(t) < LONG_WORD or not t.isascii()) if t.isalpha() else t.upper() == t.lower()
    return [m.span() for m in _TOKEN.finditer(text) if not usual(m[0])]


def window(text: str, start: int, end: int) -> str:
    """Characters before, inside and after a token, each padded to a fixed width."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")


def windows(text: str, start: int, end: int) -> list[str]:
    """Windows that together cover a whole token, each half over the one before."""
    starts = [*range(start, max(end - INSIDE, start), INSIDE // 2), max(end - INSIDE, start)]
    return [window(text, a, min(a + INSIDE, end)) for a in starts]


def _codes(windows: list[str]) -> np.ndarray:
    """Characters as numbers; those of the token apart from those around it."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(windows), -1).astype(np.int64).clip(0, 127)
    codes[:, BEFORE : BEFORE + INSIDE] += 128
    return codes


def train_network(windows: list[str], labels: np.ndarray, recall: float = 0.98, epochs: int = 15) -> SecretNetwork | None:
    """A network for labelled windows (1 is a secret); None if one of the labels is missing.

    A quarter of the findings of each label is kept apart: on it the outputs are
    calibrated, and the threshold is the highest that finds ``recall`` of its
    secrets. With fewer than four of a label, those learned from stand in.
    """
    if min(labels.sum(), len(labels) - labels.sum()) == 0:
        return None
    random = np.random.default_rng(9)
    codes, parts = _codes(windows), [random.permutation(np.flatnonzero(labels == x)) for x in (0, 1)]
    own = np.concatenate([p[len(p) // 4 :] for p in parts])
    apart = np.concatenate([p[: len(p) // 4] if len(p) >= 4 else p for p in parts])
    net = SecretNetwork(random.normal(0, 0.1, (REACH, 256, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.3, FILTERS), 0.0)
    seen = [np.full(x.shape, 1e-3) for x in (net.filters, net.shift, net.weights)]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(own), max(1, len(own) // 64)):
            best, at = net.answers(codes[rows])
            active = np.maximum(best, 0)
            error = weight[rows] * (1 / (1 + np.exp(-(active @ net.weights + net.bias).clip(-30, 30))) - labels[rows]) / len(rows)
            back = error[:, None] * net.weights * (best > 0)
            slopes = [np.zeros(net.filters.shape), back.sum(axis=0), error @ active]
            for i in range(REACH):
                np.add.at(slopes[0][i], (np.take_along_axis(codes[rows], at + i, axis=1), np.arange(FILTERS)), back)
            for value, slope, past in zip((net.filters, net.shift, net.weights), slopes, seen):
                past += slope**2
                value -= 0.05 * slope / np.sqrt(past)
            net.bias -= 0.1 * error.sum()
    raw = np.log(net.probability(codes[apart]).clip(1e-9, 1 - 1e-9)) - np.log1p(-net.probability(codes[apart]).clip(1e-9, 1 - 1e-9))
    scales = np.geomspace(0.1, 4, 30)
    net.scale = float(min(scales, key=lambda s: np.logaddexp(0, np.where(labels[apart] == 1, -1, 1) * s * raw).mean()))
    secrets = np.sort(net.probability(codes[apart])[labels[apart] == 1])
    net.threshold = float(secrets[int((1 - recall) * len(secrets))])
    return net


def labelled_findings(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """``(window, label, order)``: tokens the patterns call secret, hidden name and all, and other tokens that they don't.

    ``order`` is random, but always the same for a token after the same characters.
    Of either label, the first ``rows`` of all ``docs`` in this order are there;
    most others are left out before their windows are made.
    """

    def find(batches: Iterator) -> Iterator:
        import pandas as pd

        first: dict[int, dict[str, int]] = {0: {}, 1: {}}
        last = {0: 1 << 32, 1: 1 << 32}

        def add(value: str, start: int, end: int, label: int) -> None:
            order, own = crc32(value[max(0, start - 8) : end].encode("utf-8", "surrogatepass")), first[label]
            if order <= last[label]:
                own.update((w, order) for w in windows(value, start, end))
                if len(own) > 2 * rows:
                    first[label] = dict(heapq.nsmallest(rows, own.items(), key=lambda x: (x[1], x[0])))
                    last[label] = max(first[label].values())

        for batch in batches:
            for value in batch["text"].dropna():
                known = pattern_spans(value)
                for _, end, _, start in known:
                    add(value, start, end, 1)
                for a, b in candidates(value):
                    if not any(a < end and start < b for start, end, _, _ in known):
                        add(value, a, b, 0)
        for label, own in first.items():
            yield pd.DataFrame({"window": pd.Series(list(own), dtype=object), "label": label, "order": pd.Series(list(own.values()), dtype="int64")})

    return docs.select(F.col(text).cast("string").alias("text")).mapInPandas(find, "window string, label int, order long")


def fit_secret_network(findings: DataFrame, rows: int = TRAINING_ROWS, recall: float = 0.98) -> SecretNetwork | None:
    """Learn from ``findings (window, label)``, from up to half of ``rows`` of each label, always the same ones."""
    order = F.col("order") if "order" in findings.columns else F.xxhash64("window")
    parts = [findings.where(F.col("label") == x).distinct().orderBy(order, "window").limit(rows // 2) for x in (0, 1)]
    table = parts[0].unionByName(parts[1]).toPandas()
    return train_network(table["window"].tolist(), table["label"].to_numpy(float), recall)


def find_secrets(text: str | None, network: SecretNetwork | None) -> list[tuple[int, int, str, int]]:
    """All spans of a text, by start and then kind. Those of the network can overlap others, but begin after the names in front of secrets."""
    text = text or ""
    known = pattern_spans(text)
    if network is not None:
        tokens = [(next((v for _, _, _, v in known if a <= v < b), a), b) for a, b in candidates(text)]
        parts = [windows(text, a, b) for a, b in tokens]
        if parts:
            scores = network.probability(_codes([w for own in parts for w in own]))
            best = np.maximum.reduceat(scores, np.cumsum([0, *map(len, parts[:-1])]))
            known += [(a, b, "model", a) for (a, b), score in zip(tokens, best) if score >= network.threshold]
    return sorted(known, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(docs: DataFrame, network: SecretNetwork | None, text: str = "text") -> Column:
    """Column of ``docs`` with the spans of secrets (``start, end, kind, value_start``) in code points; none for a null text."""
    shown = docs.sparkSession.sparkContext.broadcast(network)
    return F.pandas_udf(lambda texts: texts.map(lambda t: [dict(start=a, end=b, kind=k, value_start=v) for a, b, k, v in find_secrets(t, shown.value)]), SPANS)(F.col(text).cast("string"))


def redact_secrets(docs: DataFrame, network: SecretNetwork | None, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; names in front of secrets stay, other texts are unchanged."""
    shown = docs.sparkSession.sparkContext.broadcast(network)

    def redact(value: str | None) -> str | None:
        at, out = 0, []
        for start, end in sorted((v, b) for _, b, _, v in find_secrets(value, shown.value)):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join(out) + value[at:] if out else value

    return docs.withColumn(text, F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")(F.col(text).cast("string")))
