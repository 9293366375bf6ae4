"""Repeated rows and keys: re-entered copies, corrections, double appends and
spelling variants.

Everything here is a grouped aggregate. Where one row of a group must be
picked (the latest central row), ``max_by`` over the group does it with
partial aggregation, so a group holding a third of all rows is combined inside
each scan task before the shuffle and never gathered into one task. Source
rows seldom repeat, so they are shuffled once and grouped afterwards, in tasks
of bounded size; a large group passes through its task without being held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import day_key
from stockflow.functions.text import item_key, warehouse_key
from stockflow.operators.grouping import gather_groups

_SOURCE_VALUE_COLUMNS = ["opening_stock", "receipts", "issues", "unit_value"]

# DuckDB SQL for day-warehouse-item keys held more than once in the source.
DUPLICATE_STOCK_KEYS_SQL = """
SELECT CAST(stock_date AS DATE) AS stock_date, warehouse_id, item_name,
       count(*) AS rows,
       count(DISTINCT (opening_stock, receipts, issues, unit_value)) AS versions,
       min(id) AS min_id, max(id) AS max_id
FROM stock_entries
GROUP BY 1, 2, 3
HAVING count(*) > 1
"""

# DuckDB SQL keeping the first entry of each group of re-entered copies.
DEDUPE_STOCK_ENTRIES_SQL = """
SELECT min(id) AS id, stock_date, warehouse_id, item_name, opening_stock, receipts, issues, unit_value
FROM stock_entries
GROUP BY ALL
"""

# DuckDB SQL collapsing repeated lake rows with their number of copies.
DEDUPE_LAKE_ROWS_SQL = """
SELECT id, item_name, opening_stock, receipts, issues, unit_value, stock_date, warehouse_id,
       count(*) AS copies
FROM landed_stock
GROUP BY ALL
"""

# DuckDB SQL for central day-item keys published more than once.
CENTRAL_DUPLICATE_KEYS_SQL = """
SELECT CAST(stock_date AS DATE) AS stock_date, item_name, count(*) AS rows,
       min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT (total_rec, opening_stock, receipts, issues, closing_stock, closing_value)) > 1
           AS differing
FROM central_stock
GROUP BY 1, 2
HAVING count(*) > 1
"""

# DuckDB SQL for the latest central row of each day and item.
CENTRAL_LATEST_ROWS_SQL = """
SELECT id, CAST(stock_date AS DATE) AS stock_date, item_name, total_rec, opening_stock, receipts,
       issues, closing_stock, closing_value
FROM central_stock
QUALIFY row_number() OVER (PARTITION BY CAST(stock_date AS DATE), item_name ORDER BY id DESC) = 1
"""

# DuckDB SQL counting central rows per day.
RECORDS_PER_DATE_SQL = """
SELECT CAST(stock_date AS DATE) AS stock_date, count(*) AS rows FROM central_stock GROUP BY 1
"""

# DuckDB SQL for source rows whose closing stock is negative.
NEGATIVE_CLOSING_ROWS_SQL = """
SELECT id, warehouse_id, item_name, CAST(stock_date AS DATE) AS stock_date,
       CAST(opening_stock AS BIGINT) + receipts - issues AS closing_stock
FROM stock_entries
WHERE CAST(opening_stock AS BIGINT) + receipts - issues < 0
"""

# DuckDB SQL for items spelt in more than one way. The SQL trims blanks
# only, where the library strips any outer white space; they agree on names
# whose outer white space is blanks.
ITEM_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(trim(nfc_normalize(item_name))) AS item_key, item_name, rows, warehouses
  FROM (SELECT item_name, count(*) AS rows, count(DISTINCT warehouse_id) AS warehouses
        FROM stock_entries WHERE item_name IS NOT NULL GROUP BY item_name) t
)
SELECT item_key, item_name, rows, warehouses FROM s
WHERE item_key IN (SELECT item_key FROM s GROUP BY item_key HAVING count(*) > 1)
"""

# DuckDB SQL for warehouse ids spelt in more than one way (blanks trimmed).
WAREHOUSE_ID_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(trim(warehouse_id)) AS warehouse_key, warehouse_id, rows
  FROM (SELECT warehouse_id, count(*) AS rows FROM stock_entries
        WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id) t
)
SELECT warehouse_key, warehouse_id, rows FROM s
WHERE warehouse_key IN (SELECT warehouse_key FROM s GROUP BY warehouse_key HAVING count(*) > 1)
"""

# DuckDB SQL for company-wide daily totals over the latest central rows.
CENTRAL_DAILY_VALUE_SQL = """
SELECT stock_date, count(*) AS items,
       CAST(sum(closing_stock) AS BIGINT) AS closing_stock,
       CAST(sum(closing_value) AS DECIMAL(38,2)) AS closing_value
FROM (""" + CENTRAL_LATEST_ROWS_SQL + """) latest
GROUP BY 1
"""


# DuckDB SQL for the published closing values of every item over time.
CENTRAL_VALUE_HISTORY_SQL = """
WITH c AS (SELECT CAST(stock_date AS DATE) AS stock_date, item_name, arg_max(closing_value, id) AS closing_value
           FROM central_stock GROUP BY 1, 2)
SELECT item_name, stock_date, closing_value, lag(stock_date) OVER w AS previous_date,
       lag(closing_value) OVER w AS previous_value, CAST(closing_value - lag(closing_value) OVER w AS DECIMAL(11,2)) AS change
FROM c WINDOW w AS (PARTITION BY item_name ORDER BY stock_date)
"""


def duplicate_stock_keys(source: DataFrame) -> DataFrame:
    """Day-warehouse-item keys held by two or more source rows, with the
    number of distinct quantity/price versions and the id range."""
    keys = ["stock_date", "warehouse_id", "item_name"]
    rows = gather_groups(source.withColumn("stock_date", day_key("stock_date")), *keys)
    version = F.struct(*_SOURCE_VALUE_COLUMNS)
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(version).alias("versions"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("rows") > 1)
    )


def dedupe_stock_entries(source: DataFrame) -> DataFrame:
    """Source rows without re-entered copies: per group of rows equal in every
    column but the id, the row with the lowest id."""
    value_columns = [c for c in source.columns if c != "id"]
    return (
        gather_groups(source, *value_columns)
        .groupBy(*value_columns)
        .agg(F.min("id").alias("id"))
        .select("id", *value_columns)
    )


def dedupe_lake_rows(lake: DataFrame) -> DataFrame:
    """One row per distinct lake row, with ``copies``, the times it occurs."""
    return lake.groupBy(*lake.columns).agg(F.count(F.lit(1)).alias("copies"))


def central_duplicate_keys(central: DataFrame) -> DataFrame:
    """Central day-item keys held by two or more rows, and whether the rows
    disagree on any measure."""
    rows = central.withColumn("stock_date", day_key("stock_date"))
    measures = F.struct("total_rec", "opening_stock", "receipts", "issues", "closing_stock", "closing_value")
    return (
        rows.groupBy("stock_date", "item_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            (F.countDistinct(measures) > 1).alias("differing"),
        )
        .where(F.col("rows") > 1)
    )


def central_latest_rows(central: DataFrame) -> DataFrame:
    """Per central day and item, the row with the highest id, its stock_date
    reduced to the calendar day."""
    rows = central.withColumn("stock_date", day_key("stock_date"))
    others = [c for c in rows.columns if c not in ("stock_date", "item_name")]
    latest = rows.groupBy("stock_date", "item_name").agg(
        F.max_by(F.struct(*others), F.col("id")).alias("latest")
    )
    return latest.select(
        "latest.id",
        "stock_date",
        "item_name",
        *[f"latest.{c}" for c in others if c != "id"],
    )


def central_daily_value(central: DataFrame) -> DataFrame:
    """Company-wide totals per day over the latest central row of each item."""
    latest = central_latest_rows(central)
    return latest.groupBy("stock_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("closing_stock").cast("bigint")).alias("closing_stock"),
        F.sum(F.col("closing_value").cast("decimal(38,2)")).cast("decimal(38,2)").alias("closing_value"),
    )


def records_per_date(central: DataFrame) -> DataFrame:
    """Central rows per calendar day (rows, not the sum of ``total_rec``)."""
    return (
        central.select(day_key("stock_date").alias("stock_date"))
        .groupBy("stock_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def item_name_variants(source: DataFrame) -> DataFrame:
    """Item keys spelt in more than one way, one row per spelling.

    Rows are first reduced to one per exact spelling (rows and distinct
    warehouses); only those are keyed and compared.
    """
    spellings = (
        source.where(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("warehouse_id").alias("warehouses"))
        .withColumn("item_key", item_key("item_name"))
    )
    spelled = Window.partitionBy("item_key")
    return (
        spellings.withColumn("spellings", F.count(F.lit(1)).over(spelled))
        .where(F.col("spellings") > 1)
        .select("item_key", "item_name", "rows", "warehouses")
    )


def warehouse_id_variants(source: DataFrame) -> DataFrame:
    """Warehouse keys spelt in more than one way, one row per spelling."""
    spellings = (
        source.where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("warehouse_key", warehouse_key("warehouse_id"))
    )
    spelled = Window.partitionBy("warehouse_key")
    return (
        spellings.withColumn("spellings", F.count(F.lit(1)).over(spelled))
        .where(F.col("spellings") > 1)
        .select("warehouse_key", "warehouse_id", "rows")
    )


def negative_closing_rows(source: DataFrame) -> DataFrame:
    """Source rows whose closing stock (64-bit) is below zero."""
    from stockflow.functions.columns import closing_quantity

    return source.select(
        "id",
        "warehouse_id",
        "item_name",
        day_key("stock_date").alias("stock_date"),
        closing_quantity().alias("closing_stock"),
    ).where(F.col("closing_stock") < 0)


def central_value_history(central: DataFrame) -> DataFrame:
    """Per item and published day, the latest row's closing value and how it
    changed since the item's previous published day (null on its first)."""
    before = Window.partitionBy("item_name").orderBy("stock_date")
    rows = central_latest_rows(central).select("item_name", "stock_date", "closing_value").select(
        "*", F.lag("stock_date").over(before).alias("previous_date"), F.lag("closing_value").over(before).alias("previous_value"))
    return rows.withColumn("change", (F.col("closing_value") - F.col("previous_value")).cast("decimal(11,2)"))
