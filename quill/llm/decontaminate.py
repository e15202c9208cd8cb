"""Find benchmark passages in documents by winnowing.

Every window of consecutive benchmark words counts as leaked where a document
holds it. Of the k-grams in each such window both sides keep the one with the
smallest hash, so a shared window always shares a kept k-gram. Documents and
items meet on these fingerprints, and each meeting is extended word by word.
Only DataFrame operations run on the data.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from quill.llm.storage import small_side, written

WINDOW = 10


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z; none for null."""
    small = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(tokens: Column, size: int, use) -> Column:
    """``use`` of each run of ``size`` elements, in order; each run reads only its own elements."""
    starts = F.sequence(F.lit(0), F.size(tokens) - size)
    return F.when(F.size(tokens) >= size, F.transform(starts, lambda i: use(*(F.get(tokens, i + k) for k in range(size))))).otherwise(F.array().cast("array<bigint>"))


def grams(tokens: Column, size: int) -> Column:
    """Hash of each run of ``size`` words, in order."""
    return bound(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: _runs(h, size, F.xxhash64))


def fingerprints(tokens: Column, window: int) -> Column:
    """The smallest k-gram hash in each run of ``window`` words, with k = half a window."""
    size = (window + 1) // 2
    smallest = F.least if window > size else F.coalesce
    return bound(grams(tokens, size), lambda g: F.array_distinct(_runs(g, window - size + 1, smallest)))


def _sides(tokens: Column, at: Column, window: int) -> tuple[Column, Column]:
    """Words before the k-gram at ``at`` (from 0), nearest first, and from it on, as far as a window reaches; null beyond the ends."""
    reach = window - (window + 1) // 2
    before = [F.get(tokens, at - 1 - i) for i in range(reach)]
    return F.array(*before).cast("array<string>"), F.array(*(F.get(tokens, at + i) for i in range(window)))


def _equal_words(a: Column, b: Column) -> Column:
    """How many words two arrays share from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document ``(doc_id, n_words, n_hit, item_ids)``.

    ``n_hit`` counts the words inside any passage of ``window`` words that an
    item also has; ``item_ids`` names these items, each once. An item of fewer
    words counts as one window, an item without words never occurs. Documents
    that are null or empty have no words. ``doc_id`` must be unique and not null.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item_id"), words(F.col(item_text)).alias("words")).where(F.size("words") > 0)
    items = written(spark, items.withColumn("window", F.least(F.size("words"), F.lit(window))), "benchmark_items")
    windows = sorted(r.window for r in items.select("window").distinct().collect())  # ``window`` numbers at most

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = bound(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), F.array(*(F.struct(F.lit(n).alias("window"), fingerprints(w, n).alias("values")) for n in windows)).alias("prints") if windows else F.array().alias("prints")))
    prints = written(spark, texts.select("doc_id", prints.alias("p")).select("doc_id", "p.*"), "fingerprints")
    counts = prints.select("doc_id", "n_words")
    if not windows:
        return counts.select("*", F.lit(0).alias("n_hit"), F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>").alias("item_ids"))

    found = None
    for n in windows:
        size = (n + 1) // 2
        own = items.where(F.col("window") == n)
        kept = own.select("item_id", "words", fingerprints(F.col("words"), n).alias("kept"), F.posexplode(grams(F.col("words"), size)).alias("at", "gram"))
        before, after = _sides(F.col("words"), F.col("at"), n)
        places = written(spark, kept.where(F.array_contains("kept", F.col("gram"))).select("gram", "item_id", before.alias("item_before"), after.alias("item_after")), "benchmark_prints")

        met = prints.select("doc_id", F.explode(F.element_at("prints", windows.index(n) + 1)["values"]).alias("gram"))
        met = met.join(places.select("gram").distinct(), "gram").groupBy("doc_id").agg(F.collect_set("gram").alias("met"))
        hits = texts.join(small_side(written(spark, met, "met"), 200_000), "doc_id").select("doc_id", "met", words(F.col("text")).alias("words"))
        hits = hits.select("doc_id", "words", F.explode(bound(grams(F.col("words"), size), lambda g: F.filter(
            F.transform(g, lambda x, i: F.struct(x.alias("gram"), i.alias("at"))), lambda x: F.array_contains("met", x["gram"])))).alias("hit"))
        before, after = _sides(F.col("words"), F.col("hit.at"), n)
        hits = hits.select("doc_id", "hit.*", before.alias("before"), after.alias("after")).join(places, "gram")
        hits = hits.select("doc_id", "item_id", "at", _equal_words(F.col("before"), F.col("item_before")).alias("left"), _equal_words(F.col("after"), F.col("item_after")).alias("right"))
        hits = hits.where(F.col("left") + F.col("right") >= n).select("doc_id", "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("stop"))
        found = hits if found is None else found.unionByName(hits)

    found = written(spark, found.distinct(), "benchmark_hits")
    spans = found.groupBy("doc_id", "start").agg(F.max("stop").alias("stop"))
    spans = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, x: F.struct(
        F.greatest(s["end"], x["stop"]).alias("end"), (s["n"] + F.greatest(x["stop"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("n")))
    covered = spans.select("doc_id", covered["n"].alias("n_hit"))
    leaked = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    none = F.array().cast(leaked.schema["item_ids"].dataType)
    return counts.join(covered.join(leaked, "doc_id"), "doc_id", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold any benchmark passage. Rows without an id can't be told apart and stay."""
    found = find_contamination(docs, benchmark, doc_id, text, **options).where("n_hit > 0").select(F.col("doc_id").alias("leaked_id"))
    leaked = small_side(written(docs.sparkSession, found, "leaked"))
    return docs.join(leaked, docs[doc_id] == leaked.leaked_id, "left_anti")
