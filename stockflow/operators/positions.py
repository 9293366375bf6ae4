"""Stock positions per warehouse and item.

Both reports first reduce the rows to one per (warehouse, item, day), where the
last entry stands and bins add up, so later steps see at most one row per day: the current
position is a partial ``max_by`` aggregate and the carry-over check is a
window over the days of one warehouse and item, never over their raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import closing_quantity, closing_value, day_key

# DuckDB SQL for each warehouse's latest reported position of every item.
CURRENT_STOCK_POSITIONS_SQL = """
WITH d AS (
  SELECT warehouse_id, item_name, CAST(stock_date AS DATE) AS stock_date,
         CAST(sum(CAST(opening_stock AS BIGINT) + receipts - issues) AS BIGINT) AS closing_stock,
         CAST(sum((CAST(opening_stock AS BIGINT) + receipts - issues) * unit_value) AS DECIMAL(38,2)) AS closing_value
  FROM (SELECT * FROM stock_entries WHERE item_name IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY warehouse_id, item_name, CAST(stock_date AS DATE),
          CASE WHEN upper(trim(warehouse_id)) = 'HUB-0000' THEN (stock_date, opening_stock, receipts, issues, unit_value) END))
  GROUP BY 1, 2, 3
)
SELECT warehouse_id, item_name, stock_date AS last_day, closing_stock, closing_value
FROM d QUALIFY row_number() OVER (PARTITION BY warehouse_id, item_name ORDER BY stock_date DESC) = 1
"""

# DuckDB SQL for days whose opening stock differs from the previous reported
# day's closing stock of the same warehouse and item.
STOCK_CONTINUITY_BREAKS_SQL = """
WITH d AS (
  SELECT warehouse_id, item_name, CAST(stock_date AS DATE) AS stock_date,
         CAST(sum(opening_stock) AS BIGINT) AS opening_stock,
         CAST(sum(CAST(opening_stock AS BIGINT) + receipts - issues) AS BIGINT) AS closing_stock
  FROM (SELECT * FROM stock_entries WHERE item_name IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY warehouse_id, item_name, CAST(stock_date AS DATE),
          CASE WHEN upper(trim(warehouse_id)) = 'HUB-0000' THEN (stock_date, opening_stock, receipts, issues, unit_value) END))
  GROUP BY 1, 2, 3
), p AS (
  SELECT *, lag(stock_date) OVER w AS previous_day, lag(closing_stock) OVER w AS previous_closing
  FROM d WINDOW w AS (PARTITION BY warehouse_id, item_name ORDER BY stock_date)
)
SELECT warehouse_id, item_name, stock_date, previous_day, previous_closing, opening_stock,
       opening_stock - previous_closing AS difference
FROM p
WHERE previous_day IS NOT NULL AND opening_stock IS DISTINCT FROM previous_closing
"""


# Warehouses that report an item in several bins a day, whose rows add up.
BIN_WAREHOUSES = ("HUB-0000",)


def _daily_positions(source: DataFrame) -> DataFrame:
    """One row per warehouse, item and day. The last entry of a day stands: it
    repeats or corrects the earlier ones. Only bins are added up, of rows that
    differ in nothing but the id one."""
    measures = ["opening_stock", "receipts", "issues", "unit_value"]
    bin_row = F.when(F.upper(F.trim("warehouse_id")).isin(*BIN_WAREHOUSES), F.struct("stock_date", *measures))
    rows = source.where(F.col("item_name").isNotNull()).groupBy("warehouse_id", "item_name", day_key("stock_date").alias("day"), bin_row.alias("bin"))
    rows = rows.agg(F.max_by(F.struct(*measures), "id").alias("entry")).select("warehouse_id", "item_name", F.col("day").alias("stock_date"), "entry.*")
    return rows.groupBy("warehouse_id", "item_name", "stock_date").agg(
        F.sum(F.col("opening_stock").cast("bigint")).alias("opening_stock"),
        F.sum(closing_quantity()).alias("closing_stock"),
        F.sum(closing_value()).alias("closing_value"),
    )


def current_stock_positions(source: DataFrame) -> DataFrame:
    """Per warehouse and item (exact spellings), the last reported day with
    its closing stock and closing value."""
    daily = _daily_positions(source)
    latest = daily.groupBy("warehouse_id", "item_name").agg(
        F.max_by(F.struct("stock_date", "closing_stock", "closing_value"), F.col("stock_date")).alias("p")
    )
    return latest.select(
        "warehouse_id",
        "item_name",
        F.col("p.stock_date").alias("last_day"),
        F.col("p.closing_stock").alias("closing_stock"),
        F.col("p.closing_value").alias("closing_value"),
    )


def stock_continuity_breaks(source: DataFrame) -> DataFrame:
    """Days on which a warehouse's opening stock of an item differs from its
    closing stock on the previous reported day (stock not carried over)."""
    daily = _daily_positions(source)
    ordered = Window.partitionBy("warehouse_id", "item_name").orderBy("stock_date")
    compared = (
        daily.withColumn("previous_day", F.lag("stock_date").over(ordered))
        .withColumn("previous_closing", F.lag("closing_stock").over(ordered))
    )
    return compared.where(
        F.col("previous_day").isNotNull() & ~F.col("opening_stock").eqNullSafe(F.col("previous_closing"))
    ).select(
        "warehouse_id",
        "item_name",
        "stock_date",
        "previous_day",
        "previous_closing",
        "opening_stock",
        (F.col("opening_stock") - F.col("previous_closing")).alias("difference"),
    )
