"""Prepare a documents table for language-model training, stage by stage.

Each stage works on all documents that the one before it kept. Its result is
written as Parquet and read back before the next stage, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.contamination import drop_contaminated
from stockflow.llm.language import keep_identified
from stockflow.llm.mixing import mix_documents
from stockflow.llm.neardup import drop_near_duplicates
from stockflow.llm.sharding import assign_shards
from stockflow.llm.tables import read_benchmark, read_documents
from stockflow.session import materialize

SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the labelled languages."""
    return keep_identified(docs, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates (80 % of five-word shingles) keep the least doc_id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def sample_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their weights."""
    return mix_documents(docs).where("selected").select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of every document."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", sample_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
