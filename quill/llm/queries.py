"""The operators applied to the tables of a folder: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quill.llm import chat, decontaminate, exact_search, html_text, language, mixing, near_duplicates, quality, repeated_passages, secret_scan, toxicity, whitening


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to; one of them is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, ordered so that each source's characters follow its weight (the square root of its size)."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"))
    return mixed.orderBy("mix_slot", "mix_place", "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document: ``(doc_id, held_out, score, predicted)``; a fifth of the labels is held out."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    machine = quality.fit_quality(docs, labels.where(_fold(5) != 0), ["n_chars"])
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), machine, ["n_chars"])
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page: ``(page_id, url, text, n_chars)``."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", F.coalesce(html_text.extract_main_text(F.col("html")), F.lit("")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document: ``(doc_id, held_out, lang_pred, score)``; a quarter of the documents is held out."""
    docs = _table(spark, base_dir, "documents")
    profiles = language.fit_profiles(docs.where(_fold(4) != 2))
    found = language.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates: ``(doc_id, class_id, copy_of, n_links)`` for each document."""
    return near_duplicates.similarity_classes(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, all spans as ``kind:start:end``, and a digest of those the patterns find."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    network = secret_scan.fit_secret_network(secret_scan.labelled_findings(docs))
    found = docs.select("doc_id", secret_scan.secret_spans(docs, network).alias("found"))
    by_pattern = F.filter("found", lambda s: s["kind"] != "model")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in each document: ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``."""
    found = decontaminate.find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document: ``(doc_id, held_out, score, predicted)``; a fifth of the labels is held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(toxicity.with_labels(docs, _table(spark, base_dir, "labels").where(_fold(5) != 0), "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations that no longer one repeats, as chat markup: ``(conv_id, part, n_turns, text)``."""
    return chat.format_conversations(_table(spark, base_dir, "conversations"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector: ``(query_id, rank, vec_id, score)``."""
    return exact_search.nearest_by_product(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector on the eight main components, scaled to unit variance: ``(vec_id, component, n, deviation, whitened, explained, identity_error)``."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model).where("whitened is not null").select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())) if model else F.array().cast("array<double>")
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without passages of 35 words that recur anywhere: ``(doc_id, n_words, n_removed, kept_sha256)``."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = repeated_passages.remove_repeated_passages(docs)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
