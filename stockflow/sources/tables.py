"""Reading named Parquet tables from a folder.

A folder of tables holds one ``<name>.parquet`` per table (a file or a
directory of files). Tables with a declared schema are always read with it,
so no type is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``folder``, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_stock_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouses' source stock rows."""
    return read_table(spark, folder, "stock_entries", schemas.SOURCE_SCHEMA)


def read_central_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The central daily summary table as published."""
    return read_table(spark, folder, "central_stock", schemas.CENTRAL_SCHEMA)


def read_upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Upload requests, one per warehouse and date range."""
    return read_table(spark, folder, "upload_requests", schemas.UPLOAD_REQUEST_SCHEMA)


def read_visit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the website-visit topic."""
    return read_table(spark, folder, "visit_events", schemas.VISIT_EVENT_SCHEMA)
