"""Intermediate tables of the operators, in the folder all executors share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from quill.session import new_run_dir


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table and read back: later steps neither repeat its work nor depend on the executors that did it."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows, of a few short columns each, that a broadcast takes at most.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, to be broadcast in joins if it has ``rows`` rows at most; larger ones are joined by shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


#: Bits of a table of flags at most: 16 MB.
FLAG_BITS = 1 << 27


def key_flags(keys: DataFrame, key: str) -> np.ndarray:
    """Bits, by value, of a column of random longs: a key whose bit is not set is not among them. About eight for each key, up to ``FLAG_BITS``."""
    bits = min(1 << max(8 * keys.count(), 1 << 10).bit_length(), FLAG_BITS)
    at = F.col(key).bitwiseAND(F.lit(bits - 1))
    found = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({key} & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def flagged(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = keys & np.uint64(len(flags) * 64 - 1)
    return flags[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1) == 1
