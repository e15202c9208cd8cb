"""Similarity join of texts on word n-grams, with MinHash bands.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold. Band and row counts follow from the recall wanted at that
threshold. Copies (the same words in the same order) are one text with several
documents. Texts that meet in a band are candidates; all candidates that hang
together are compared on their full n-gram sets, in blocks, so that a large
group of near copies spreads over tasks and its pairs are counted, not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quill.llm.components import connected_components
from quill.llm.storage import small_side, written
from quill.llm.text_arrays import PRIME, groups, mix, shingles, sums_by_text, text_bytes, word_hashes

#: Texts, and bytes of text, of a block; a task compares two blocks.
BLOCK_TEXTS = 512
BLOCK_BYTES = 8 << 20


def band_shape(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows): the most rows per band with which pairs at the threshold share a band with probability ``recall``."""
    for rows in range(most_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows)))) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            return max(bands, 1), rows
    raise ValueError("no band shape gives that recall with so few hashes")


def word_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles and word hashes with their offsets. A text without words has its bytes as its one word."""
    data, at = text_bytes(texts)
    hashes, offsets = word_hashes(data, at)
    bare = np.diff(offsets) == 0
    if bare.any():
        raw = [hash_bytes(data[at[i] : at[i + 1]]) for i in np.flatnonzero(bare)]
        hashes = np.insert(hashes, offsets[:-1][bare], np.array(raw, np.uint64))
        offsets = np.concatenate([[0], np.cumsum(np.diff(offsets) + bare)])
    return *shingles(hashes, offsets, size), hashes, offsets


def hash_bytes(data: np.ndarray) -> int:
    """Hash of a text without words, whose every byte counts."""
    import hashlib

    return int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little")


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, high, low, n_bytes, bands)``: high and low identify the sequence of words."""
    random = np.random.default_rng(5).integers(1, 1 << 63, (2, bands * rows), dtype=np.uint64)
    flips, factors = random[0], random[1] | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text", 1 << 18):
            grams, ends, hashes, offsets = word_shingles(batch.column("text"), size)
            place = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
            high = mix(sums_by_text(mix(hashes + place.astype(np.uint64) * np.uint64(PRIME)), offsets))
            low = mix(sums_by_text(mix(hashes ^ mix(place.astype(np.uint64) + np.uint64(1))), offsets))
            band = np.zeros((batch.num_rows, bands), np.uint64)
            for i in range(bands * rows):
                smallest = np.minimum.reduceat((grams ^ flips[i]) * factors[i], ends[:-1])
                band[:, i // rows] = mix(band[:, i // rows] * np.uint64(PRIME) + smallest)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, bands, dtype=np.int32)), pa.array(band.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(np.diff(text_bytes(batch.column("text"))[1])), flat], ["doc_id", "high", "low", "n_bytes", "bands"])

    return docs.mapInArrow(sign, "doc_id long, high long, low long, n_bytes long, bands array<long>")


def _compare(threshold: float, size: int):
    """For applyInArrow: links of the texts of one block, or between two, and the smallest linked id."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        ids, weight = table["doc_id"].to_numpy(), table["n_docs"].to_numpy()
        side, within = table["side"].to_numpy(), table["i"][0].as_py() == table["j"][0].as_py()
        sets = []
        for batch in groups(iter(table.select(["text"]).to_batches()), "text"):
            grams, ends, _, _ = word_shingles(batch.column(0), size)
            sets += [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        lengths = np.array([len(s) for s in sets])
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        names, grams = np.unique(np.concatenate(sets), return_inverse=True)
        seen = np.zeros(len(names), np.int32)
        links, texts, root = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), np.arange(len(ids))
        for k in range(len(ids)):
            own = grams[offsets[k] : offsets[k + 1]]
            seen[own] = 1
            common = np.add.reduceat(seen[grams], offsets[:-1])
            seen[own] = 0
            alike = common >= threshold * (lengths + lengths[k] - common) - 1e-9
            alike[k] = False
            if not within:
                alike &= side != side[k]
            links[k], texts[k] = weight[alike].sum(), alike.sum()
            joined = np.unique(root[np.append(np.flatnonzero(alike), k)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return pa.table({"doc_id": ids, "root": ids[root], "n_links": links, "n_texts": texts})

    return compare


def similarity_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """Per document: ``(doc_id, class_id, copy_of, n_links)``.

    ``class_id`` is the smallest id that the document is linked to, directly or
    over others; ``copy_of`` the smallest id with the same words; ``n_links`` how
    many other documents are copies or similar at ``threshold`` or more.

    Words are compared without case and punctuation. A text of fewer than
    ``size`` words is one n-gram; texts without any word are compared byte by
    byte, null as an empty one. Ids must be unique, not null, and integers.
    """
    spark = docs.sparkSession
    bands, rows = band_shape(threshold, recall)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = written(spark, _signatures(texts, size, bands, rows), "signatures")
    copies = written(spark, signed.groupBy("high", "low").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n_docs"), F.max("n_bytes").alias("n_bytes")), "copies")

    firsts = signed.join(copies.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi")
    met = firsts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    met = met.select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    buckets = met.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(met.join(buckets, "bucket").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    candidates = written(spark, candidates.join(copies, candidates.node == copies.copy_of).select("component", F.col("node").alias("doc_id"), "n_docs", "n_bytes"), "candidates")

    blocks = candidates.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("n_blocks"))
    placed = candidates.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    paired = texts.join(small_side(written(spark, placed, "placed")), "doc_id").select("*", other.alias("other"))
    paired = paired.select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), F.col("block").alias("side"), "doc_id", "n_docs", "text")
    compared = written(spark, paired.groupBy("component", "i", "j").applyInArrow(_compare(threshold, size), "doc_id long, root long, n_links long, n_texts long"), "compared")

    links = compared.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    firsts = copies.join(links, copies.copy_of == links.doc_id, "left").drop("doc_id")
    firsts = firsts.join(classes, firsts.copy_of == classes.node, "left")
    firsts = firsts.select("high", "low", "copy_of", F.coalesce("component", "copy_of").alias("class_id"), (F.col("n_docs") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "high", "low").join(firsts, ["high", "low"]).select("doc_id", "class_id", "copy_of", "n_links")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the near duplicates: of each class the document with the smallest id stays.

    Rows with the same id and text are one document, of which one row stays. Rows
    without an id can't be told apart and stay.
    """
    classes = written(docs.sparkSession, similarity_classes(docs, doc_id, text, **options), "classes")
    repeated = small_side(classes.where("class_id != doc_id").select(F.col("doc_id").alias("repeated_id")))
    kept = docs.join(repeated, docs[doc_id].cast("long") == repeated.repeated_id, "left_anti")
    twice = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("twice_id"))
    if twice.isEmpty():
        return kept
    twice = small_side(written(docs.sparkSession, twice, "repeated_rows"))
    same = kept[doc_id].cast("long") == twice.twice_id
    return kept.join(twice, same, "left_anti").unionByName(kept.join(twice, same, "left_semi").dropDuplicates([doc_id, text]))
