"""Trie of conversations: which beginnings they share, how often, and what sharing them saves.

Every turn gets a digest of its conversation up to it. A count-min sketch of all
digests never counts too few, so an estimate of one proves that a beginning occurs
once; what follows it belongs to that conversation alone and becomes nodes on the
spot. Only beginnings that may be shared are shuffled and grouped exactly.

What a subtree sums up is gathered without walking the levels: each node stands for
its smallest conversation, and a conversation adds what it stands for to all nodes
on its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quill.llm.storage import written
from quill.llm.text_arrays import mix

#: Rows of the sketch, and cells of a row: twice the digests, up to this. More digests than that only mean more shuffling.
SKETCH_ROWS, MOST_CELLS = 3, 1 << 24
#: Cells that are handed on together.
BLOCK_CELLS = 1 << 12
KEY = ["k0", "k1"]


def _cell(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The cell of a sketch's row that counts each key; ``cells`` is a power of two."""
    return (mix(keys + np.uint64((row + 1) * 0xD1342543DE82EF95 % (1 << 64))) & np.uint64(cells - 1)).astype(np.int64)


def repeated_cells(digests: DataFrame, key: str, cells: int) -> np.ndarray:
    """Count-min sketch of a column of longs, as far as it matters here: whether each cell counted more than one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            for row in range(SKETCH_ROWS):
                at, n = np.unique(_cell(keys, row, cells), return_counts=True)
                table[row, at] = np.minimum(table[row, at] + n, 2)
        blocks = table.reshape(-1, min(BLOCK_CELLS, cells))
        used = np.flatnonzero(blocks.any(axis=1))
        for some in np.array_split(used, max(1, len(used) // 256)):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([blocks[i].tobytes() for i in some], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint8).astype(np.int64) for c in table["counts"])
        return pa.table({"block": table["block"][:1], "repeated": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})

    counted = digests.select(key).mapInArrow(count, "block long, counts binary")
    found = counted.groupBy("block").applyInArrow(add, "block long, repeated binary").toArrow()  # a bit for each cell
    size = min(BLOCK_CELLS, cells)
    out = np.zeros((SKETCH_ROWS * cells // size, size // 8), np.uint8)
    for block, bits in zip(found["block"].to_pylist(), found["repeated"].to_pylist()):
        out[block] = np.frombuffer(bits, np.uint8)
    return out.reshape(SKETCH_ROWS, -1)


def _occurs_once(digests: DataFrame, key: str, cells: int):
    """A function that tells of keys whether the sketch proves them to occur once."""
    shown = digests.sparkSession.sparkContext.broadcast(repeated_cells(digests, key, cells))

    @F.arrow_udf("boolean")
    def once(column: pa.Array) -> pa.Array:
        keys, out = column.to_numpy(zero_copy_only=False).view(np.uint64), np.zeros(len(column), bool)
        for row, bits in enumerate(shown.value):
            at = _cell(keys, row, cells)
            out |= bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 0
        return pa.array(out)

    return once


def _digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, k0, k1, p0, p1, n_bytes, last)``: each turn with the digests of all up to it and up to the one before."""
    own = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text")).where("conv_id is not null")
    rows = rows.select("conv_id", F.row_number().over(own).alias("depth"), F.lead("role").over(own).isNull().alias("last"), "role", "text")
    marks = [F.xxhash64(F.lit(i), "depth", "role", "text").cast("decimal(38,0)").alias(f"m{i}") for i in range(2)]
    rows = rows.select("conv_id", "depth", "last", F.octet_length("text").cast("long").alias("n_bytes"), *marks)
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *(F.sum(f"m{i}").over(so_far).alias(f"s{i}") for i in range(2)))

    def key(depth: Column, sums: list[Column]) -> list[Column]:
        return [F.when(depth == 0, 0).otherwise(F.xxhash64(F.lit(i), depth, *sums)) for i in range(2)]

    k = key(F.col("depth"), [F.col("s0"), F.col("s1")])
    p = key(F.col("depth") - 1, [(F.col(f"s{i}") - F.col(f"m{i}")).cast("decimal(38,0)") for i in range(2)])
    return rows.select("conv_id", "depth", *(c.alias(n) for c, n in zip([*k, *p], [*KEY, "p0", "p1"])), "n_bytes", "last")


def _ends(rows: DataFrame) -> DataFrame:
    """``(k0, k1, ends_sha256)``: digest of the ids, in order, that end at each node. Ids stream through; none are gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("k0", pa.int64()), ("k1", pa.int64()), ("ends_sha256", pa.string())])
        table = lambda done: pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*done), schema)], schema=schema)
        open_, state = None, None
        for batch in batches:
            done = []
            ids = batch.column("conv_id").to_pylist()
            keys = np.stack([batch.column(k).to_numpy() for k in KEY], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
            for a, b in zip(starts[:-1], starts[1:]):
                part, key = ",".join(map(str, ids[a:b])).encode(), tuple(keys[a:b][:1].ravel().tolist())
                if key == open_:
                    state.update(b"," + part)
                elif key:
                    if open_ is not None:
                        done.append((*open_, state.hexdigest()))
                    open_, state = key, hashlib.sha256(part)
            if done:
                yield table(done)
        if open_ is not None:
            yield table([(*open_, state.hexdigest())])

    return rows.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(digest, "k0 long, k1 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that starts so and ``depth`` how many
    turns that is, from 0 for the root; ``parent_conv_id`` is the parent node's
    ``conv_id``. ``n_convs`` counts the conversations, ``n_children`` the next turns
    they go on with, ``n_leaves`` the nodes below (or the node itself) without
    children. ``saved_bytes`` is what storing each text of the subtree once saves.
    ``ends_sha256`` is the SHA-256 digest of the ids that end here, ascending and
    joined by commas.

    Turns are ordered by ``turn``, null first, then role and text; a null role or
    text is an empty one, repeated rows are turns of their own, and rows without
    ``conv_id`` belong to no conversation. ``conversations (conv_id)`` names those
    that count even if they have no turns. Without any conversation there is no row.
    """
    spark = turns.sparkSession
    rows = _digests(turns)
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    rows = written(spark, rows, "prefixes")
    begun = rows.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    roots = ids.where("conv_id is not null").distinct().join(begun, "conv_id", "left").withColumn("last", F.coalesce("last", F.lit(True)))
    zero = F.lit(0).cast("long")
    roots = roots.select("conv_id", F.lit(0).alias("depth"), *(zero.alias(k) for k in (*KEY, "p0", "p1", "n_bytes")), "last")

    cells = 1 << min(max(2 * rows.count(), 1 << 12).bit_length(), most_cells.bit_length() - 1)
    once = _occurs_once(rows, "k0", cells)
    rows = rows.withColumns({"single": once("k0"), "tail": (F.col("depth") > 1) & once("p0")})
    # What follows a beginning that occurs once does so, too, even where the sketch can't prove it.
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("tail", F.bool_or("tail").over(so_far))
    rows = rows.unionByName(roots.withColumns({"single": F.lit(False), "tail": F.lit(False)}))
    shared = written(spark, rows.where("not tail").drop("tail"), "shared_prefixes")

    nodes = shared.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.max("p0").alias("p0"), F.max("p1").alias("p1"), F.max((F.col("single") & ~F.col("last")).cast("long")).alias("goes_on"))
    children = nodes.where("depth > 0").groupBy(F.col("p0").alias("k0"), F.col("p1").alias("k1")).agg(F.count("*").alias("n"))
    nodes = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n", F.lit(0)) + F.col("goes_on")).drop("n")
    nodes = written(spark, nodes, "trie_nodes")

    # What each conversation stands for, added to every node on its path.
    leaf = ((F.col("n_children") == 0) | (F.col("goes_on") == 1)).cast("long")
    stands = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), leaf.alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = shared.join(stands, ["conv_id", "depth"], "left").select(*KEY, F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf"))
    sums = sums.groupBy(*KEY).agg(F.sum("saved").alias("saved_bytes"), F.sum("leaf").alias("n_leaves"))

    parents = nodes.select(F.col("k0").alias("p0"), F.col("k1").alias("p1"), F.col("conv_id").alias("parent_conv_id"), F.lit(True).alias("inner"))
    found = nodes.withColumn("inner", F.col("depth") > 0).join(parents, ["p0", "p1", "inner"], "left").join(sums, KEY).join(_ends(shared.where("last")), KEY, "left")
    nobody = F.sha2(F.lit(""), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    found = found.withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).select(*columns)
    one = F.lit(1).cast("long")
    alone = rows.where("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_bytes"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends_sha256"))
    return found.unionByName(alone)
