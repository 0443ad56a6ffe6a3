"""Documents to training shards: quality rules, near duplicates, benchmark passages, source mix, shards.

Every stage reads what the one before kept and takes effect on it; each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.llm.decontaminate import without_benchmark
from demostar.llm.mixing import mixed_sources
from demostar.llm.near_duplicates import without_near_duplicates
from demostar.llm.quality import good_documents
from demostar.llm.scratch import written
from demostar.llm.sharding import with_shards

SHARDS = 16


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves, or are unlike prose."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return without_near_duplicates(docs, shingle=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read small sources up to twice as often as large ones; every document stays at least once."""
    own = {c: f"__{c}" for c in docs.columns if c.lower() in ("mix_pass", "mix_block")}
    mixed = mixed_sources(docs.withColumnsRenamed(own), max_repeats=2.0)
    return mixed.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the documents into shards of equal size."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
