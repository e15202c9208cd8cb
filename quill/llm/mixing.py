"""Order documents so that their sources follow target weights, by Pfair scheduling.

Each source is cut into blocks. A source of weight w may use its i-th block
from slot floor((i-1)/w) on and has to by slot ceil(i/w); of the blocks that may
be used, the one with the earliest deadline goes first. So at every slot a
source is less than one block away from its share, however long the run is.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quill.llm.storage import BROADCAST_ROWS, small_side, written

#: Documents that are numbered together in one task, about.
BUCKET_ROWS = 50_000


def plan_slots(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, array]:
    """The slot of each of a source's ``blocks``, by exact weights: earliest deadline first among released blocks."""
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    exact = {name: Fraction(w) for name, w in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    whole = {name: int(w * scale) for name, w in exact.items()}
    total = sum(whole.values())
    plan = {name: array("q") for name in blocks}
    waiting = [(0, -(-total // whole[name]), name) for name, n in blocks.items() if n > 0]
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, name = heapq.heappop(ready)
        plan[name].append(slot)
        slot += 1
        if (i := len(plan[name])) < blocks[name]:
            heapq.heappush(waiting, (i * total // whole[name], -(-(i + 1) * total // whole[name]), name))
    return plan


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, size: Column | None = None, block: int = 100_000, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``mix_slot`` and ``mix_place`` to ``docs``; in their order, sources follow ``weights``.

    ``size`` is what the weights share out (the characters of ``text`` unless
    given; use ``lit(1)`` for documents) and ``block`` how much of it a block
    holds. Inside a source the order is random but always the same. A document
    belongs to the block in which it starts. Without ``weights`` each source
    weighs the square root of its size. Every document is kept once: when a
    source has run out, its slots stay empty and the others keep their relative
    weights. A null source is a source of its own; a source without a weight is an error.
    Rows that share an id, or have none, stand at one place.
    """
    spark = docs.sparkSession
    amount = F.coalesce((F.char_length("text") if size is None else size).cast("long"), F.lit(0))
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))
    mixed = F.shiftrightunsigned(F.xxhash64("own_id"), 11) / F.lit(float(1 << 53))
    own = docs.select(F.col(doc_id).alias("own_id"), name.alias("own_source"), amount.alias("amount"))
    own = own.groupBy("own_id").agg(F.min("own_source").alias("own_source"), F.sum("amount").alias("amount"))
    own = written(spark, own.withColumn("random", mixed), "mix_sizes")
    totals = {r.own_source: (r.n, r.amount) for r in own.groupBy("own_source").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")).collect()}
    if weights is None:
        share = {name: max(total, 1) ** 0.5 for name, (_, total) in totals.items()}
    else:
        share = {"null" if k is None else f"={k}": w for k, w in weights.items()}
        if missing := sorted(set(totals) - set(share)):
            raise ValueError(f"sources without a weight: {missing}")
    slots = plan_slots(share, {name: total // block + 1 for name, (_, total) in totals.items()})
    numbers = [(name, i, max(1, -(-n // BUCKET_ROWS))) for i, (name, (n, _)) in enumerate(totals.items())]
    buckets = small_side(spark.createDataFrame(numbers, "own_source string, number long, n_buckets long"))
    columns = {
        "number": np.repeat(np.arange(len(totals)), [len(slots[name]) for name in totals]),
        "nth": np.concatenate([np.zeros(0, np.int64), *(np.arange(len(slots[name])) for name in totals)]),
        "slot": np.concatenate([np.zeros(0, np.int64), *(np.asarray(slots[name]) for name in totals)]),
    }
    plan = small_side(spark.createDataFrame(pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})))  # a row for each block

    placed = own.join(buckets, "own_source").withColumn("bucket", F.floor(F.col("random") * F.col("n_buckets")))
    before = placed.groupBy("own_source", "bucket").agg(F.sum("amount").alias("in_bucket"))
    before = before.withColumn("before", F.sum("in_bucket").over(Window.partitionBy("own_source").orderBy("bucket")) - F.col("in_bucket"))
    within = Window.partitionBy("own_source", "bucket").orderBy("random", "own_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum("amount").over(within), F.lit(0)))
    placed = placed.join(F.broadcast(before) if sum(n for _, _, n in numbers) <= BROADCAST_ROWS else before, ["own_source", "bucket"])
    start = F.col("start") + F.col("before")
    placed = placed.select("own_id", "number", F.floor(start / block).alias("nth"), (start % block).alias("mix_place"))
    placed = placed.join(plan, ["number", "nth"]).select("own_id", F.col("slot").alias("mix_slot"), "mix_place")
    kept = docs.select(*(c for c in docs.columns if c not in ("mix_slot", "mix_place")))
    placed = small_side(written(spark, placed, "mix_places"))
    return kept.join(placed, kept[doc_id].eqNullSafe(placed.own_id)).drop(placed.own_id)
