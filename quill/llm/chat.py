"""Chat logs as training texts, without the snapshots that longer logs repeat.

Services log a conversation again after each turn. Every turn gets a hash of all
turns up to it; a conversation whose last hash is also a hash inside a longer
one is its prefix. Anti-joins drop these, and the rest is rendered. Only
DataFrame operations run on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quill.llm.storage import written

#: Turns that are numbered or rendered together.
PART_TURNS = 1000


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, last, prefix, role, text)``: distinct turns in order, with the hash of all up to each.

    A conversation is cut into parts by turn number, so that a long one spreads
    over tasks; ``prefix`` sums hashes of turn and place, which adds up over parts.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    turns = turns.distinct().withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    order = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.withColumn("nth", F.row_number().over(order))
    sizes = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("conv_id").orderBy(F.col("part").asc_nulls_last())) - F.col("n"))
    sizes = sizes.withColumn("length", F.sum("n").over(Window.partitionBy("conv_id")))
    rows = rows.join(sizes, (rows.conv_id == sizes.conv_id) & rows.part.eqNullSafe(sizes.part)).drop(sizes.conv_id).drop(sizes.part)
    rows = rows.withColumn("place", F.col("nth") + F.col("before"))
    marks = [F.xxhash64(F.lit(i), "place", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))).cast("decimal(20,0)") for i in range(2)]
    rows = rows.withColumns({f"mark{i}": m for i, m in enumerate(marks)})
    sums = rows.groupBy("conv_id", "part").agg(*(F.sum(f"mark{i}").alias(f"sum{i}") for i in range(2)))
    by_part = Window.partitionBy("conv_id").orderBy(F.col("part").asc_nulls_last())
    sums = sums.select(F.col("conv_id").alias("of"), F.col("part").alias("of_part"), *((F.sum(f"sum{i}").over(by_part) - F.col(f"sum{i}")).alias(f"sum{i}") for i in range(2)))
    rows = rows.join(sums, (F.col("conv_id") == F.col("of")) & F.col("part").eqNullSafe(F.col("of_part")))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    prefix = F.struct(*((F.sum(f"mark{i}").over(running) + F.col(f"sum{i}")).alias(f"h{i}") for i in range(2)))
    return rows.select("conv_id", "place", (F.col("place") == F.col("length")).alias("last"), prefix.alias("prefix"), "role", "text")


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no longer one starts with; of equal ones the smallest."""
    ends = numbered.where("last").groupBy("place", "prefix").agg(F.min("conv_id").alias("conv_id"))
    inner = numbered.where("not last").select("place", "prefix").distinct()
    return ends.join(inner, ["place", "prefix"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, n_turns, text)``: maximal conversations as chat markup, in turn order.

    ``turns`` has ``conv_id, turn, role, text``. Repeated rows count once, turns
    without a number come last, a missing role is ``unknown`` and a missing text
    is empty; rows without ``conv_id`` belong to no conversation. A conversation is
    one row; each further ``PART_TURNS`` turns start another ``part``.
    """
    numbered = written(turns.sparkSession, numbered_turns(turns.where("conv_id is not null")), "turns")
    kept = numbered.join(maximal_conversations(numbered), "conv_id", "left_semi")
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>"))
    parts = kept.select("conv_id", F.floor((F.col("place") - 1) / PART_TURNS).alias("part"), "place", line.alias("line"))
    parts = parts.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", "line"))).alias("lines"))
    return parts.select("conv_id", "part", "n_turns", F.array_join("lines.line", "\n").alias("text"))
