"""Declared schemas and column rules of the stock tables.

Every read of the lake or the central table goes through these schemas so
that types never depend on what Spark would infer from files or directory
names (a warehouse id such as ``00007`` must stay text, an empty lake must
still have columns).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Source stock rows, one per warehouse, day and item (the warehouses' table).
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("stock_date", T.TimestampNTZType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("opening_stock", T.IntegerType()),
        T.StructField("receipts", T.IntegerType()),
        T.StructField("issues", T.IntegerType()),
        T.StructField("unit_value", T.DecimalType(10, 2)),
    ]
)

# The lake: the source columns with stock_date reduced to a day. The last two
# columns are the directory partition values, day then warehouse.
LAKE_PARTITION_COLUMNS = ["stock_date", "warehouse_id"]
LAKE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("opening_stock", T.IntegerType()),
        T.StructField("receipts", T.IntegerType()),
        T.StructField("issues", T.IntegerType()),
        T.StructField("unit_value", T.DecimalType(10, 2)),
        T.StructField("stock_date", T.DateType()),
        T.StructField("warehouse_id", T.StringType()),
    ]
)
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

# Measures of the daily summary, in output order after the group keys.
SUMMARY_MEASURES = [
    "total_rec",
    "opening_stock",
    "receipts",
    "issues",
    "closing_stock",
    "closing_value",
]

# The central table as published: one row per day and item per run.
CENTRAL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("stock_date", T.TimestampNTZType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("total_rec", T.IntegerType()),
        T.StructField("opening_stock", T.IntegerType()),
        T.StructField("receipts", T.IntegerType()),
        T.StructField("issues", T.IntegerType()),
        T.StructField("closing_stock", T.IntegerType()),
        T.StructField("closing_value", T.DecimalType(10, 2)),
    ]
)

UPLOAD_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("req_id", T.LongType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

VISIT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("last_action", T.StringType()),
        T.StructField("duration", T.IntegerType()),
    ]
)

# Column rules of the warehouses' stock table and of the central table:
# names are VARCHAR(45), counts are 32-bit INT and values DECIMAL(10,2).
MAX_NAME_LENGTH = 45
INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647
DECIMAL_10_2_MAX = Decimal("99999999.99")

# Columns of the source table that must never be null.
SOURCE_REQUIRED_COLUMNS = [
    "stock_date",
    "warehouse_id",
    "item_name",
    "opening_stock",
    "receipts",
    "issues",
    "unit_value",
]
SOURCE_NAME_COLUMNS = ["warehouse_id", "item_name"]
