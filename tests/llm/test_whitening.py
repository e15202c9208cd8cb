"""Whitening against plain exact arithmetic, and on odd rows."""

from math import floor

import numpy as np
import pytest

from quill.llm import whitening

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("shape, largest", [((1, 3), 1), ((130, 5), 1000), ((64, 2), 1 << 40), ((7, 1), 0)])
def test_cross_products_are_exact(shape, largest):
    x = np.random.default_rng(1).integers(0, largest + 1, shape)
    plain = x.astype(object)
    assert (whitening.cross_products(x) == plain.T @ plain).all()


def test_whitened_vectors_against_plain_arithmetic(table):
    random = np.random.default_rng(3)
    rows = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) / 5).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [NAN] + [1.0] * 5, [INF] + [1.0] * 5]
    docs = table([(i, v, "old") for i, v in enumerate(rows + odd + rows[:1])], "vec_id long, embedding array<float>, whitened string").repartition(5)
    model = whitening.fit_whitening(docs, components=4)
    x = [[floor(1024 * float(c)) + 100_000 for c in v] for v in rows + rows[:1]]
    sums = [sum(column) for column in zip(*x)]
    assert model.n == 301 and list(model.sums) == sums and model.identity_error < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(docs, model).collect()}
    assert len(found) == 307 and all(found[300 + i].whitened is None and found[300 + i].deviation is None for i in range(6))
    assert all(found[i].deviation == sum((301 * c - s) ** 2 for c, s in zip(x[i], sums)) for i in range(300))
    white = np.array([found[i].whitened for i in [*range(300), 306]])
    assert np.abs(white.T @ white / 301 - np.eye(4)).max() < 1e-9 and np.abs(white.mean(axis=0)).max() < 1e-9
    assert model.explained == pytest.approx((lambda e: e[:4] / e.sum())(np.sort(np.linalg.eigvalsh(np.cov(np.array(x).T, bias=True)))[::-1]))


def test_no_vectors_and_no_variance(table):
    schema = "vec_id long, embedding array<double>"
    empty = table([(1, None)], schema)
    assert whitening.fit_whitening(empty) is None
    assert whitening.whiten(empty, None).first().whitened is None
    same = table([(1, [0.5, 1e300]), (2, [0.5, 1e300])], schema)
    found = whitening.whiten(same, whitening.fit_whitening(same)).first()
    assert found.whitened == [] and found.deviation == 0
