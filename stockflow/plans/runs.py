"""Job runs over a folder of tables, writing into fresh output folders.

Each function runs a job against the tables of ``folder`` (read-only) and
writes its lake or central table into a new folder under the session's
shared work folder (``spark.checkpoint.dir``). It returns what the job
produced, read back from a table that the job wrote, so the returned
DataFrame stays the same however often it is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.plans import aggregate, upload
from stockflow.sources.tables import read_stock_entries, read_upload_requests, table_path
from stockflow.session import fresh_path, materialize

# The date range uploaded by the upload runs: the days after the landed ones.
UPLOAD_START, UPLOAD_END = "2024-04-30", "2024-12-31"


def _all_warehouses(source: DataFrame) -> DataFrame:
    return source.select("warehouse_id").distinct()


def _upload_all(spark: SparkSession, folder: str, whole_days: bool) -> DataFrame:
    """The rows that uploading every warehouse appended to a new lake; the row
    count of each warehouse's slice is written beside it, in ``<lake>-slices``."""
    source = read_stock_entries(spark, folder)
    lake = fresh_path(spark, "lake")
    result = upload.upload_stock(source, UPLOAD_START, UPLOAD_END, _all_warehouses(source), lake, whole_days=whole_days)
    result.slice_counts.write.parquet(f"{lake}-slices")
    return result.rows


def upload_stock_to_new_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Upload every warehouse from 2024-04-30 to 2024-12-31 (last day at
    midnight only) into a new lake; return the appended rows."""
    return _upload_all(spark, folder, whole_days=False)


def upload_stock_whole_days_to_new_lake(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`upload_stock_to_new_lake`, taking the last day whole."""
    return _upload_all(spark, folder, whole_days=True)


def upload_stock_requests_to_new_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Run every upload request into a new lake; return the per-request report."""
    lake = fresh_path(spark, "lake")
    report = upload.upload_requests(read_stock_entries(spark, folder), read_upload_requests(spark, folder), lake)
    return materialize(report, "request-report")


def check_stock_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the source rows for an upload: those that break a column rule go
    to a quarantine, the others to the table that the upload may read. Returns
    (id, rule) for every rule broken in the quarantine."""
    quarantine = fresh_path(spark, "quarantine")
    materialize(upload.quarantine_invalid_rows(read_stock_entries(spark, folder), quarantine), "checked-entries")
    return spark.read.parquet(quarantine).select("id", F.explode("rules").alias("rule"))


def check_upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Hold failing requests back from the upload; return (req_id, reason)."""
    return upload.hold_failing_requests(read_stock_entries(spark, folder), read_upload_requests(spark, folder))[1]


def aggregate_landed_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the landed lake and publish to a new central table; return
    every summary row. The lake's row count is written beside the central
    table, in ``<central>-lake-rows``."""
    central = fresh_path(spark, "central")
    result = aggregate.aggregate_stock(
        spark,
        table_path(folder, "landed_stock"),
        central,
        fresh_path(spark, "central-rejects"),
    )
    spark.createDataFrame([(result.lake_rows,)], "lake_rows long").write.parquet(f"{central}-lake-rows")
    return result.summary


_LAKE_SHAPE = """id, item_name, opening_stock, receipts, issues, unit_value,
       CAST(stock_date AS DATE) AS stock_date, warehouse_id"""

# DuckDB SQL for the rows the upload of 2024-04-30 to 2024-12-31 appends
# (the last day at midnight only).
UPLOADED_ROWS_SQL = f"""
SELECT {_LAKE_SHAPE} FROM stock_entries
WHERE stock_date >= TIMESTAMP '2024-04-30 00:00:00' AND stock_date <= TIMESTAMP '2024-12-31 00:00:00'
"""

# DuckDB SQL for the rows the whole-day upload of the same range appends.
UPLOADED_WHOLE_DAY_ROWS_SQL = f"""
SELECT {_LAKE_SHAPE} FROM stock_entries
WHERE CAST(stock_date AS DATE) BETWEEN DATE '2024-04-30' AND DATE '2024-12-31'
"""

# DuckDB SQL for the per-request report of running every upload request.
REQUEST_REPORT_SQL = """
SELECT r.req_id, r.warehouse_id, r.start_date, r.end_date,
       CASE WHEN r.end_date IS NULL OR r.start_date > r.end_date THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN r.end_date IS NULL OR r.start_date > r.end_date THEN NULL
            ELSE (SELECT count(*) FROM stock_entries e
                  WHERE e.warehouse_id = r.warehouse_id
                    AND e.stock_date >= CAST(r.start_date AS TIMESTAMP)
                    AND e.stock_date <= CAST(r.end_date AS TIMESTAMP)) END AS rows_written
FROM upload_requests r
"""
