"""Whiten vectors by their exact covariance.

Components count as whole numbers. Blocks of rows pack each dimension's bits, less
the block's smallest value, into 64-bit words, one plane for each bit. The number
of bits that two planes share, weighted by their places, adds up to the exact
products of the dimensions; these are centred as whole numbers, so that only the
eigenvectors are computed in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Numbers whose bits are packed at once.
BLOCK_VALUES = 1 << 18
#: Whole numbers further from 0 count as this, so that sums of products fit 38 digits.
LARGEST = 1 << 45


@dataclass
class Whitening:
    """Exact count and sums of the rows learned from, and their covariance's components by falling variance."""

    dims: int
    scale: int
    shift: int
    n: int
    sums: np.ndarray  # whole numbers
    components: np.ndarray  # a column for each
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """floor(scale * x) + shift of each component; null if the vector or a component is null or not finite."""
    bounded = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(fine, F.transform(vector, lambda x: F.floor(bounded(x)) + shift))


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact products of the columns of ``x``, whole numbers from 0 on, by the bits that their planes share."""
    bits = max(int(x.max()).bit_length(), 1)
    n, dims = x.shape
    planes = (x.T[:, None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    planes = np.pad(np.packbits(planes, axis=2), ((0, 0), (0, 0), (0, -(-n // 8) % 8 and 8 - -(-n // 8) % 8))).view(np.uint64)
    kind = np.int64 if 2 * bits + n.bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], kind)
    out = np.zeros((dims, dims), kind)
    for i in range(dims):
        for b in range(bits):
            shared = np.bitwise_count(planes[i, b] & planes[i:]).sum(axis=2, dtype=np.int64).astype(kind)
            out[i, i:] += shared @ weights * weights[b]
    return np.triu(out) + np.triu(out, 1).T


def _scatter(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and products of the dimensions over all rows, as whole numbers. Each task hands on one small table."""
    size = max(64, BLOCK_VALUES // dims)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            rows = _rows(batch.column("x"), dims)
            for x in (rows[i : i + size] for i in range(0, len(rows), size)):
                low = x.min(axis=0)
                above = (x - low).sum(axis=0).astype(object)
                low = low.astype(object)
                n, sums = n + len(x), sums + above + low * len(x)
                products += cross_products(x - low.astype(np.int64)).astype(object) + np.outer(low, above) + np.outer(above, low) + np.outer(low, low) * len(x)
        if n:
            i, j = np.triu_indices(dims)
            values = [Decimal(int(v)) for v in (n, *sums, *products[i, j])]
            i, j = np.concatenate([[-1], np.full(dims, -1), i]), np.concatenate([[-1], np.arange(dims), j])
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(values, pa.decimal128(38, 0))], ["i", "j", "value"])

    totals = vectors.mapInArrow(add, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
    for i, j, value in totals.collect():  # about half the square of the dimensions
        if j < 0:
            n = int(value)
        elif i < 0:
            sums[j] = int(value)
        else:
            products[i, j] = products[j, i] = int(value)
    return n, sums, products


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8, scale: int = 1024, shift: int = 100_000) -> Whitening | None:
    """Learn from all ``vectors``; None if there are none.

    Vectors that are null or empty, or hold null or non-finite components, take no
    part, nor do vectors of another length than most (of equally many the shorter).
    Directions without variance are no components, so there can be fewer than asked for.
    """
    x = vectors.select(whole_numbers(F.col(vector), scale, shift).alias("x")).where("size(x) > 0")
    most = x.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if most is None:
        return None
    n, sums, products = _scatter(x.where(F.size("x") == most.dims), most.dims)
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / n**2).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances.max(initial=0) * most.dims * 1e-14]
    variances, directions = variances[order], directions[:, order]
    whitened = directions / np.sqrt(variances)
    error = np.abs(whitened.T @ covariance @ whitened - np.eye(len(order))).max(initial=0)
    return Whitening(most.dims, scale, shift, n, sums, directions, variances, variances / max(np.trace(covariance), 1e-300), float(error))


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, the projections of unit variance, and ``deviation``, the exact squared distance from the mean times the squared count.

    Both are null for vectors that take no part, and for all without a model;
    ``deviation`` also if it has more than 38 digits. Columns of these names are replaced.
    """
    kept = vectors.select(*(c for c in vectors.columns if c not in ("whitened", "deviation")))
    if model is None:
        return kept.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")})
    factors = model.components / np.sqrt(model.variances)

    @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
    def project(column: pa.Array) -> pa.Array:
        there = column.is_valid().to_numpy(zero_copy_only=False)
        x = _rows(column.drop_null(), model.dims)
        small = float(np.abs(x).max(initial=0)) * model.n < 2**62
        apart = model.n * (x if small else x.astype(object)) - (model.sums.astype(np.int64) if small else model.sums)
        large = float(np.abs(apart).max(initial=0)) ** 2 * model.dims >= 2**62
        squares = ((apart.astype(object) if large else apart) ** 2).sum(axis=1)
        values = (apart.astype(float) / model.n) @ factors
        deviation = np.full(len(column), None, object)
        deviation[there] = [Decimal(int(s)) if s < 10**38 else None for s in squares.tolist()]
        offsets = np.concatenate([[0], np.cumsum(there)]) * factors.shape[1]
        whitened = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()), mask=pa.array(~there))
        return pa.StructArray.from_arrays([whitened, pa.array(deviation, pa.decimal128(38, 0))], ["whitened", "deviation"])

    x = whole_numbers(F.col(vector), model.scale, model.shift)
    found = kept.withColumn("_projected", project(F.when(F.size(x) == model.dims, x)))
    return found.select(*(kept[c] for c in kept.columns), "_projected.whitened", "_projected.deviation")
