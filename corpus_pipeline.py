"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps;
``run`` writes each stage's result as a table and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quill.llm import decontaminate, language, mixing, near_duplicates, secret_scan
from quill.llm.storage import written

#: Documents handed to a Python worker at once; they can be long, and both sides hold a batch whole.
BATCH_ROWS = 500


def _in_small_batches(spark: SparkSession) -> None:
    """Set for the session, as stages run only when their result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without text or without a letter in it; give a language to those that lack one, if any could be learned."""
    _in_small_batches(spark)
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"input_{c}" for c in ("lang_pred", "lang_score") if c in docs.columns}  # kept apart from the new ones
    found = language.identify_language(docs.withColumnsRenamed(own), language.fit_profiles(docs))
    found = found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(language.UNDETERMINED))))
    return found.drop("lang_pred", "lang_score").withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    _in_small_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets by a mask; all documents stay."""
    _in_small_batches(spark)
    network = secret_scan.fit_secret_network(secret_scan.labelled_findings(docs))
    masked = secret_scan.redact_secrets(docs, network)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Order the documents so that their sources follow their weights."""
    return mixing.mix_sources(docs).orderBy("mix_slot", "mix_place", "doc_id")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask secrets", mask_secrets),
    ("mix sources", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the mixed training documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for name, stage in STAGES:
            docs = written(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    return docs
