"""Exact search for the vectors with the highest inner products.

All vectors are scored against all queries, block by block. Global histograms of
the scores, refined step by step, find each query's k-th best score; then only
scores that reach it leave the blocks, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quill.llm.storage import written

QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096
BINS = 1024


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(fine, values)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``(dims, block, ids, matrix)`` with about ``rows`` vectors of equal length in a row."""
    counts = vectors.groupBy("dims").agg(F.ceil(F.count("*") / rows).alias("n_blocks"))
    placed = vectors.join(counts, "dims").withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        return pa.table({"dims": table["dims"][:1], "block": table["block"][:1], "ids": pa.array([table["id"].to_pylist()], pa.list_(pa.int64())), "matrix": [values.tobytes()]})

    return placed.select("dims", "block", "id", "vector").groupBy("dims", "block").applyInArrow(pack, "dims int, block long, ids array<long>, matrix binary")


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and their products; a vector's product with itself is the lowest."""
    queries, ids = np.array(row["query_ids"]), np.array(row["ids"])
    scores = np.frombuffer(row["query_matrix"]).reshape(len(queries), -1) @ np.frombuffer(row["matrix"]).reshape(len(ids), -1).T
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, queries, sorter=order).clip(0, len(ids) - 1)]
    own = np.flatnonzero(ids[at] == queries)
    scores[own, at[own]] = -np.inf
    return queries, ids, scores


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other vectors with the highest products, for each query.

    Components count as whole numbers, floor(scale * x), so scores are exact while
    they stay below 2^53. Vectors that are null, or hold null or non-finite
    components, take no part; vectors of different lengths don't meet. A query with
    fewer than ``k`` others gets them all.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(vec_id).cast("long").alias("id"), is_query.alias("is_query"), quantized(F.col(vector), scale).alias("vector"))
    whole = written(spark, whole.where("vector is not null and size(vector) > 0").withColumn("dims", F.size("vector")), "vectors")
    blocks = written(spark, _blocks(whole, VECTOR_BLOCK), "vector_blocks")
    queries = _blocks(whole.where("is_query"), QUERY_BLOCK).select("dims", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    queries = written(spark, queries, "query_blocks")
    longest = whole.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = 1
    while width * BINS < 2 * longest + 2:  # products lie within +- the largest squared length
        width *= BINS
    lowest = -int(longest) - 1
    # Per query: the range of scores that holds the k-th best, and how many are above it.
    ranges = whole.where("is_query").select(F.col("id").alias("query_id"), F.lit(lowest).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))

    def with_ranges(ranges: DataFrame) -> DataFrame:
        lows = queries.select("dims", "query_block", F.posexplode("query_ids").alias("at", "query_id")).join(ranges, "query_id")
        lows = lows.groupBy("dims", "query_block").agg(F.array_sort(F.collect_list(F.struct("at", "low"))).alias("lows"))
        sides = queries.join(lows, ["dims", "query_block"]).select("dims", "query_ids", "query_matrix", F.col("lows.low").alias("lows"))
        return sides.join(blocks, "dims").repartition("query_ids", "block")

    while width >= 1:
        def count(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    row = batch.slice(row, 1).to_pylist()[0]
                    ids, _, scores = _scores(row)
                    best = -np.partition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]  # a block's others can't be among the best k
                    bins = np.floor((best - np.array(row["lows"])[:, None]) / width)
                    inside = (bins >= 0) & (bins < BINS)
                    keys, n = np.unique(np.nonzero(inside)[0] * BINS + bins[inside].astype(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"query_id": ids[keys // BINS], "bin": keys % BINS, "n": n})

        counted = with_ranges(ranges).mapInArrow(count, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        counted = counted.withColumn("reached", F.sum("n").over(down)).join(ranges, "query_id")
        # The bin with the k-th best; the lowest one with scores if there are fewer.
        chosen = F.coalesce(F.max(F.when(F.col("above") + F.col("reached") >= k, F.col("bin"))), F.min("bin"))
        found = counted.groupBy("query_id", "low", "above").agg(chosen.alias("chosen"), F.collect_list(F.struct("bin", "n")).alias("bins"))
        over = F.aggregate("bins", F.lit(0).cast("long"), lambda s, x: s + F.when(x["bin"] > F.col("chosen"), x["n"]).otherwise(0))
        ranges = written(spark, found.select("query_id", (F.col("low") + F.col("chosen") * width).alias("low"), (F.col("above") + over).alias("above")), "score_ranges")
        width //= BINS

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                row = batch.slice(row, 1).to_pylist()[0]
                queries, ids, scores = _scores(row)
                query, at = np.nonzero(scores >= np.array(row["lows"])[:, None])
                order = np.lexsort((ids[at], -scores[query, at], query))
                query, at = query[order], at[order]
                first = np.searchsorted(query, query)
                kept = np.arange(len(query)) - first < k
                query, at = query[kept], at[kept]
                yield pa.RecordBatch.from_pydict({"query_id": queries[query], "vec_id": ids[at], "score": scores[query, at].astype(np.int64)})

    hits = with_ranges(ranges).mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
