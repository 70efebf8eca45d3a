"""Corpus preparation: from raw documents to balanced shards.

Each stage reads what the one before wrote, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from lakeprep.session import load, new_run_id, prepare, shared_dir

# Documents that share this part of their five-word shingles are near duplicates.
SIMILAR = 0.8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, SIMILAR)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard of nearly equal size.

    The setting ``spark.lakeprep.slotMaps`` can name the folder with the corpus's slot maps.
    """
    return sharding.shard_documents(docs, maps=spark.conf.get("spark.lakeprep.slotMaps", None))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written once and read again."""
    prepare(spark)
    docs, folder = load(spark, sf_dir, "documents"), shared_dir(spark, "corpus", f"run={new_run_id()}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
