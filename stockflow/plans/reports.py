"""Reports over a folder of stock tables.

Each function takes a session and the folder holding the tables
(``stock_entries``, ``landed_stock``, ``central_stock``, ``upload_requests``,
``visit_events``, ...), reads what it needs with the declared schemas and
returns the report as a DataFrame, without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import approx, duplicates, onhand, positions, quality, reconcile, requests, summary, timeline
from stockflow.functions.columns import in_date_range
from stockflow.sources.lake import read_lake
from stockflow.sources.tables import (
    read_central_stock,
    read_stock_entries,
    read_table,
    read_upload_requests,
    table_path,
)

# Parameters of the reports that take a date range.
SLICE_START, SLICE_END = "2024-04-30", "2024-12-31"
LANDED_FIRST_DAY, LANDED_LAST_DAY = "2024-01-01", "2024-04-29"
FEBRUARY_FIRST, FEBRUARY_LAST = "2024-02-01", "2024-02-29"


def _lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake(spark, table_path(folder, "landed_stock"))


def stock_summary_of_source(spark: SparkSession, folder: str) -> DataFrame:
    """The daily per-item summary over every source row."""
    return summary.stock_summary(read_stock_entries(spark, folder))


def stock_summary_of_built_view(spark: SparkSession, folder: str) -> DataFrame:
    """The daily per-item summary over stock rows built from order lines and parts."""
    view = summary.built_stock_view(read_table(spark, folder, "lineitem"), read_table(spark, folder, "part"))
    return summary.stock_summary(view)


def stock_summary_of_february(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of the lake days of February 2024, reading only those days."""
    return summary.stock_summary_day_range(_lake(spark, folder), FEBRUARY_FIRST, FEBRUARY_LAST)


def stock_summary_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The summary per day, warehouse and item over every source row."""
    return summary.stock_summary_by_warehouse(read_stock_entries(spark, folder))


def stock_summary_normalized_items(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary with item spellings merged by their key."""
    return summary.stock_summary_normalized_items(read_stock_entries(spark, folder))


def warehouse_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, items, closing stock and value per warehouse and day."""
    return summary.warehouse_daily_totals(read_stock_entries(spark, folder))


def unit_value_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Pricing warehouses and price range per day and item."""
    return summary.unit_value_spread(read_stock_entries(spark, folder))


def audit_central_records_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Central rows per day."""
    return duplicates.records_per_date(read_central_stock(spark, folder))


def lake_total_count(spark: SparkSession, folder: str) -> DataFrame:
    """All lake rows as a one-row table."""
    return reconcile.lake_total_count(_lake(spark, folder))


def lake_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's day-warehouse partitions with rows and distinct ids."""
    return reconcile.lake_partition_inventory(_lake(spark, folder))


def read_lake_with_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake row with the declared lake types."""
    return _lake(spark, folder)


def validate_stock_entries(spark: SparkSession, folder: str) -> DataFrame:
    """(id, rule) for each source column rule a row breaks."""
    return quality.source_rule_violations(read_stock_entries(spark, folder))


def conform_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lake summary rows the central table would refuse, per column and rule."""
    return quality.summary_rule_violations(summary.stock_summary(_lake(spark, folder)))


def slice_id_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse, id bounds and rows of the slice from 2024-04-30 to
    2024-12-31 (midnight)."""
    source = read_stock_entries(spark, folder)
    return reconcile.slice_id_bounds(source.where(in_date_range(SLICE_START, SLICE_END)))


def negative_closing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows whose closing stock is negative."""
    return duplicates.negative_closing_rows(read_stock_entries(spark, folder))


def duplicate_stock_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Day-warehouse-item keys the source holds more than once."""
    return duplicates.duplicate_stock_keys(read_stock_entries(spark, folder))


def dedupe_stock_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows without re-entered copies."""
    return duplicates.dedupe_stock_entries(read_stock_entries(spark, folder))


def dedupe_lake_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lake rows with their number of copies."""
    return duplicates.dedupe_lake_rows(_lake(spark, folder))


def late_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows entered after a later day of their warehouse."""
    return timeline.late_entries(read_stock_entries(spark, folder))


def warehouse_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Unreported days inside each warehouse's reporting span."""
    return timeline.warehouse_day_gaps(read_stock_entries(spark, folder))


def reconcile_lake_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Lake partitions of 2024-01-01 to 2024-04-29 classified against the source."""
    return reconcile.reconcile_lake_with_source(
        read_stock_entries(spark, folder), _lake(spark, folder), LANDED_FIRST_DAY, LANDED_LAST_DAY
    )


def central_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Central day-item keys held more than once."""
    return duplicates.central_duplicate_keys(read_central_stock(spark, folder))


def central_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest central row of each day and item."""
    return duplicates.central_latest_rows(read_central_stock(spark, folder))


def reconcile_central_with_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Published central rows compared with a fresh lake summary."""
    return reconcile.reconcile_central_with_lake(read_central_stock(spark, folder), _lake(spark, folder))


def central_daily_value(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide daily totals from the latest central rows."""
    return duplicates.central_daily_value(read_central_stock(spark, folder))


def item_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Items spelt in more than one way."""
    return duplicates.item_name_variants(read_stock_entries(spark, folder))


def warehouse_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse ids spelt in more than one way."""
    return duplicates.warehouse_id_variants(read_stock_entries(spark, folder))


def validate_upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    """(req_id, reason) for requests that must not run as they are."""
    return requests.validate_upload_requests(read_upload_requests(spark, folder), read_stock_entries(spark, folder))


def lake_freshness_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """How far the lake lags the source per warehouse."""
    return reconcile.lake_freshness_by_warehouse(read_stock_entries(spark, folder), _lake(spark, folder))


def uncovered_source_days(spark: SparkSession, folder: str) -> DataFrame:
    """Source warehouse days that no lake row and no valid request covers."""
    return reconcile.uncovered_source_days(
        read_stock_entries(spark, folder), _lake(spark, folder), read_upload_requests(spark, folder)
    )


def approx_distinct_items_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items per day."""
    return approx.approx_distinct_items_per_day(read_stock_entries(spark, folder))


def approx_warehouses_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct warehouses per item."""
    return approx.approx_warehouses_per_item(read_stock_entries(spark, folder))


def approx_closing_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of per-row closing value per item."""
    return approx.approx_closing_value_percentiles(read_stock_entries(spark, folder))


def current_stock_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each warehouse's latest reported position of every item."""
    return positions.current_stock_positions(read_stock_entries(spark, folder))


def stock_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose opening stock was not carried over from the previous day."""
    return positions.stock_continuity_breaks(read_stock_entries(spark, folder))


def lake_pending_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks of each warehouse that are neither landed nor requested yet."""
    return reconcile.lake_pending_uploads(
        read_stock_entries(spark, folder), _lake(spark, folder), read_upload_requests(spark, folder)
    )


def central_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Published closing value of every item over time, with its changes."""
    return duplicates.central_value_history(read_central_stock(spark, folder))


def carried_forward_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide stock per day and item; missing reports keep their stock."""
    return onhand.carried_forward_stock(read_stock_entries(spark, folder))


def monthly_stock_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end statement per warehouse and item."""
    return onhand.monthly_stock_statement(read_stock_entries(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """How long each warehouse's stock lasts at the rate of its last 28 days."""
    return onhand.stock_cover_days(read_stock_entries(spark, folder))


def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """How long ago each warehouse received the stock it still holds."""
    return onhand.stock_ageing(read_stock_entries(spark, folder))
