"""From raw documents to training shards, in five stages.

Each stage works on the documents that the one before it kept. ``run`` stores
every stage's result, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.llm.decontamination import drop_benchmark_passages
from shopmetrics.llm.mixing import repeat_to_targets
from shopmetrics.llm.near_duplicates import drop_similar_documents
from shopmetrics.llm.quality import drop_low_quality
from shopmetrics.llm.sharding import shuffle_into_shards
from shopmetrics.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the likelihood ratio reject."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_similar_documents(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop whole documents until each source has its share of the mix."""
    return repeat_to_targets(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal size; adds ``shard`` and ``slot``."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", keep_unleaked),
    ("source mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
