"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a table folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items of a table folder: item_id, text."""
    return spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")


def read_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Judgements of some documents of a table folder: doc_id, quality, toxic."""
    return spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
