"""The operators applied to the tables of a folder: one function of (spark, folder) per report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.llm import decontaminate, language_model, mixing, near_duplicates, personal_data, quality, quality_classifier, repeated_passages, secrets, sharding, target_resampling, token_alignment, toxicity
from demostar.llm.scratch import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of ten words or more that benchmark items also hold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_matches(docs, _table(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.filter("overlap.matches.item", lambda x: x.isNotNull())))
    n_hit = decontaminate.hit_words(F.col("overlap.matches"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce(F.array_max("overlap.matches.length"), F.lit(0).cast("long")).alias("longest_match"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules per document, and whether it is kept."""
    found = quality.with_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *[F.col(f"quality.{c}") for c in names], F.col("quality.failed_counts").alias("base_failed"), "quality.kept", "quality.character_distance", "quality.word_distance")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard (0 to 15) and slot of every document, with the size and checksum a reader verifies."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.with_shards(docs, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to read when sources are mixed evenly, but none over twice as often as another."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mixed_sources(docs, max_repeats=2.0).select("doc_id", "source", "mix_pass", "mix_block")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans as kind:start:end."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan_versions(docs, scratch_path(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")
    base = F.filter("secrets", lambda x: x["kind"].isin(*kinds))
    return found.select("doc_id", *[_count(F.col("secrets"), k).alias(f"n_{k}") for k in kinds], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of adjacent words."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), shingle=2, percent=80)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", "component_id", "kept")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 12 words or more that an earlier document holds too."""
    found = repeated_passages.repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(F.col("key").alias("doc_id"), F.col("first_key").alias("first_doc_id"), "start_word", "end_word")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a word model and a subword model; a fifth of them is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = language_model.text_probabilities(_table(spark, folder, "documents").select("doc_id", "text"), ~held_out, model)
    return found.select(F.col("key").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the terms that disclose it: counts per kind, and all spans as kind:start:end."""
    found = personal_data.personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda x: x["kind"].isin(*personal_data.KINDS))
    return found.select(F.col("key").alias("doc_id"), *[_count(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.KINDS], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic; labels of a quarter of the documents are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, folder, "labels").where(~held_out)
    found = toxicity.toxicity(_table(spark, folder, "documents").select("doc_id", "text"), labels, into="score")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much their runs of words are like those of the benchmark."""
    found = target_resampling.resampled(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), percent=5, min_words=20)
    return found.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary relate in every document; the files are in the folder TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.token_links(_table(spark, folder, "documents").select("doc_id", "text"), *files)
    return found.withColumnRenamed("key", "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality; labels of a third of the documents are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    found = quality_classifier.quality_scores(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
