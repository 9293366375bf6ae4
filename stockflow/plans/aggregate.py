"""Aggregation jobs: summarise the lake and publish to the central table.

The summary is computed once and written as a table in the shared work
folder (under ``spark.checkpoint.dir``), because it is used several times: it is checked against the central
table's rules, its accepted rows are written, its refused rows are written to
the reject folder, and it is returned. The lake's row count is observed
while the summary is computed, so the lake is scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import day_key
from stockflow.operators.duplicates import records_per_date
from stockflow.operators.quality import split_summary_rows
from stockflow.operators.summary import stock_summary
from stockflow.sources.central import append_central, read_central_table, upsert_central, write_rejects
from stockflow.sources.lake import read_lake
from stockflow.session import materialize


class PublishError(RuntimeError):
    """Summary rows were refused by the central table's rules."""


@dataclass
class AggregateResult:
    """What an aggregation run read, published and refused."""

    summary: DataFrame
    lake_rows: int
    published: DataFrame
    rejected: DataFrame


def summarise_lake(lake: DataFrame) -> tuple[DataFrame, int]:
    """The materialised lake summary and the lake's row count."""
    summary = materialize(stock_summary(lake), "lake-summary")
    # Every lake row is counted in exactly one summary row; an empty lake has none.
    return summary, int(summary.agg(F.sum("total_rec")).first()[0] or 0)


def aggregate_stock(spark: SparkSession, lake_path: str, central_path: str, reject_path: str,
                    strict: bool = False) -> AggregateResult:
    """Summarise the whole lake per day and item and append the rows that
    pass the central rules to the central table (which assigns ids); refused
    rows go to the reject folder with the rules broken. With ``strict`` the
    job fails instead when any row is refused, before anything is written.
    Every run appends every day again; see :func:`aggregate_new_keys` for a
    rerun-safe form."""
    summary, lake_rows = summarise_lake(read_lake(spark, lake_path))
    accepted, rejected = split_summary_rows(summary)
    if strict and rejected.limit(1).count() > 0:
        raise PublishError("summary rows break the central table's rules")
    append_central(spark, accepted, central_path)
    write_rejects(rejected, reject_path)
    return AggregateResult(summary, lake_rows, accepted, rejected)


def aggregate_new_keys(spark: SparkSession, lake_path: str, central_path: str,
                       reject_path: str) -> AggregateResult:
    """Append only summary rows whose (day, item) the central table does not
    hold yet; keys already present are never changed, so a second run appends
    nothing. Returns the appended rows as ``published``."""
    summary, lake_rows = summarise_lake(read_lake(spark, lake_path))
    central = read_central_table(spark, central_path)
    held = central.select(day_key("stock_date").alias("stock_date"), "item_name").distinct()
    new = summary.join(
        held,
        [summary["stock_date"] == held["stock_date"], summary["item_name"].eqNullSafe(held["item_name"])],
        "left_anti",
    )
    new = materialize(new, "new-summary-keys")
    accepted, rejected = split_summary_rows(new)
    append_central(spark, accepted, central_path)
    write_rejects(rejected, reject_path)
    return AggregateResult(summary, lake_rows, accepted, rejected)


def upsert_summary(spark: SparkSession, lake_path: str, central_path: str,
                   reject_path: str) -> AggregateResult:
    """Merge the lake summary into the central table by day and item: each
    accepted key ends with exactly its new row, all earlier rows of the key
    replaced; other rows stay. Merging twice equals merging once."""
    summary, lake_rows = summarise_lake(read_lake(spark, lake_path))
    accepted, rejected = split_summary_rows(summary)
    upsert_central(spark, accepted, central_path)
    write_rejects(rejected, reject_path)
    return AggregateResult(summary, lake_rows, accepted, rejected)


def audit_records_per_date(spark: SparkSession, central_path: str) -> DataFrame:
    """Central rows per day of the central table at ``central_path``."""
    return records_per_date(read_central_table(spark, central_path))
