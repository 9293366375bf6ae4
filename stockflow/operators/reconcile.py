"""Comparisons between the source, the lake, the requests and the central
table.

Each comparison aggregates both sides to the level being compared first and
then joins the aggregates, so the join moves one row per key rather than the
rows themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import day_key
from stockflow.operators.duplicates import central_latest_rows
from stockflow.operators.requests import request_days
from stockflow.operators.summary import SUMMARY_COLUMNS, stock_summary

# DuckDB SQL for the lake's partitions and their row counts.
LAKE_PARTITION_INVENTORY_SQL = """
SELECT stock_date, warehouse_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM landed_stock GROUP BY 1, 2
"""

# DuckDB SQL counting the lake's rows.
LAKE_TOTAL_COUNT_SQL = "SELECT count(*) AS rows FROM landed_stock"

# DuckDB SQL for how far the lake lags the source per warehouse.
LAKE_FRESHNESS_SQL = """
WITH s AS (SELECT warehouse_id, max(CAST(stock_date AS DATE)) AS last_source_day FROM stock_entries GROUP BY 1),
l AS (SELECT warehouse_id, max(stock_date) AS last_lake_day FROM landed_stock GROUP BY 1),
p AS (SELECT warehouse_id, count(*) AS pending_rows FROM stock_entries e
      WHERE NOT EXISTS (SELECT 1 FROM landed_stock x WHERE x.warehouse_id = e.warehouse_id AND x.id = e.id)
      GROUP BY 1),
w AS (SELECT warehouse_id FROM s UNION SELECT warehouse_id FROM l)
SELECT w.warehouse_id, s.last_source_day, l.last_lake_day, coalesce(p.pending_rows, 0) AS pending_rows
FROM w LEFT JOIN s USING (warehouse_id) LEFT JOIN l USING (warehouse_id) LEFT JOIN p USING (warehouse_id)
"""

# DuckDB SQL for source days that neither the lake nor a valid request covers.
UNCOVERED_SOURCE_DAYS_SQL = """
SELECT warehouse_id, CAST(stock_date AS DATE) AS stock_date, count(*) AS rows
FROM stock_entries e
WHERE NOT EXISTS (SELECT 1 FROM landed_stock l
                  WHERE l.warehouse_id = e.warehouse_id AND l.stock_date = CAST(e.stock_date AS DATE))
  AND NOT EXISTS (SELECT 1 FROM upload_requests r
                  WHERE r.warehouse_id = e.warehouse_id AND r.end_date IS NOT NULL
                    AND r.start_date <= r.end_date
                    AND CAST(e.stock_date AS DATE) BETWEEN r.start_date AND r.end_date)
GROUP BY 1, 2
"""

# DuckDB SQL classifying each lake partition of 2024-01-01 to 2024-04-29
# against the source rows it should hold.
RECONCILE_LAKE_WITH_SOURCE_SQL = """
WITH s AS (SELECT CAST(stock_date AS DATE) AS stock_date, warehouse_id, id, count(*) AS n FROM stock_entries
           WHERE CAST(stock_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-04-29' GROUP BY 1, 2, 3),
l AS (SELECT stock_date, warehouse_id, id, count(*) AS n FROM landed_stock
      WHERE stock_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-29' GROUP BY 1, 2, 3),
j AS (SELECT coalesce(s.stock_date, l.stock_date) AS stock_date,
             coalesce(s.warehouse_id, l.warehouse_id) AS warehouse_id,
             coalesce(s.n, 0) AS sn, coalesce(l.n, 0) AS ln
      FROM s FULL OUTER JOIN l ON s.stock_date = l.stock_date AND s.warehouse_id = l.warehouse_id
                               AND s.id IS NOT DISTINCT FROM l.id),
g AS (SELECT stock_date, warehouse_id, sum(sn) AS source_rows, sum(ln) AS lake_rows,
             max(ln) > 1 AS dup, bool_or(sn > 0 AND ln = 0) AS incomplete,
             bool_or(ln > 0 AND sn = 0) AS extra
      FROM j GROUP BY 1, 2)
SELECT stock_date, warehouse_id, CAST(source_rows AS BIGINT) AS source_rows,
       CAST(lake_rows AS BIGINT) AS lake_rows,
       CASE WHEN lake_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'unexpected'
            WHEN dup THEN 'duplicated' WHEN incomplete THEN 'incomplete'
            WHEN extra THEN 'extra' ELSE 'match' END AS status
FROM g
"""


# DuckDB SQL for every lake row with its declared types.
LAKE_ROWS_SQL = """
SELECT id, item_name, opening_stock, receipts, issues, unit_value, stock_date, warehouse_id FROM landed_stock
"""

# DuckDB SQL for the id bounds of each warehouse's 2024-04-30..2024-12-31
# slice (both days at midnight).
SLICE_ID_BOUNDS_SQL = """
SELECT warehouse_id, min(id) AS min_id, max(id) AS max_id, count(*) AS rows
FROM stock_entries
WHERE stock_date >= TIMESTAMP '2024-04-30 00:00:00' AND stock_date <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY 1
"""

# DuckDB SQL comparing the latest central rows with a fresh lake summary on
# the days the central table has published.
RECONCILE_CENTRAL_WITH_LAKE_SQL = """
WITH c AS (
  SELECT CAST(stock_date AS DATE) AS stock_date, item_name, total_rec, opening_stock, receipts, issues,
         closing_stock, closing_value
  FROM central_stock
  QUALIFY row_number() OVER (PARTITION BY CAST(stock_date AS DATE), item_name ORDER BY id DESC) = 1
), f AS (
  SELECT stock_date, item_name, count(*) AS total_rec,
         sum(CAST(opening_stock AS BIGINT)) AS opening_stock, sum(CAST(receipts AS BIGINT)) AS receipts,
         sum(CAST(issues AS BIGINT)) AS issues,
         sum(CAST(opening_stock AS BIGINT) + receipts - issues) AS closing_stock,
         sum((CAST(opening_stock AS BIGINT) + receipts - issues) * unit_value) AS closing_value
  FROM landed_stock WHERE stock_date IN (SELECT stock_date FROM c) GROUP BY 1, 2
)
SELECT coalesce(c.stock_date, f.stock_date) AS stock_date, coalesce(c.item_name, f.item_name) AS item_name,
       CASE WHEN f.stock_date IS NULL THEN 'only_central'
            WHEN c.stock_date IS NULL THEN 'only_lake'
            WHEN c.total_rec IS NOT DISTINCT FROM f.total_rec
             AND c.opening_stock IS NOT DISTINCT FROM f.opening_stock
             AND c.receipts IS NOT DISTINCT FROM f.receipts
             AND c.issues IS NOT DISTINCT FROM f.issues
             AND c.closing_stock IS NOT DISTINCT FROM f.closing_stock
             AND c.closing_value IS NOT DISTINCT FROM f.closing_value THEN 'equal'
            ELSE 'different' END AS status
FROM c FULL OUTER JOIN f ON c.stock_date = f.stock_date AND c.item_name IS NOT DISTINCT FROM f.item_name
"""


# DuckDB SQL for the weeks whose stock still has to be requested.
LAKE_PENDING_UPLOADS_SQL = """
WITH d AS (SELECT warehouse_id, CAST(stock_date AS DATE) AS day, count(*) AS n FROM stock_entries GROUP BY 1, 2)
SELECT warehouse_id, CAST(date_trunc('week', day - 1) AS DATE) + 1 AS week_start, min(day) AS first_day, max(day) AS last_day,
       count(*) AS days, CAST(sum(n) AS BIGINT) AS rows
FROM d
WHERE NOT EXISTS (SELECT 1 FROM landed_stock l WHERE l.warehouse_id = d.warehouse_id AND l.stock_date = d.day)
  AND NOT EXISTS (SELECT 1 FROM upload_requests r WHERE r.warehouse_id = d.warehouse_id AND d.day BETWEEN r.start_date AND r.end_date)
GROUP BY 1, 2
"""


def lake_total_count(lake: DataFrame) -> DataFrame:
    """All lake rows, repeats included, as a one-row table."""
    return lake.agg(F.count(F.lit(1)).alias("rows"))


def lake_partition_inventory(lake: DataFrame) -> DataFrame:
    """Day-warehouse partitions with their rows and distinct ids; a partition
    with more rows than ids holds repeated entries."""
    return lake.groupBy("stock_date", "warehouse_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids")
    )


def slice_id_bounds(source: DataFrame) -> DataFrame:
    """Per warehouse: lowest and highest id and the row count of the rows
    given (a slice). The bounds split a slice into parallel id ranges."""
    return source.groupBy("warehouse_id").agg(
        F.min("id").alias("min_id"), F.max("id").alias("max_id"), F.count(F.lit(1)).alias("rows")
    )


def reconcile_lake_with_source(source: DataFrame, lake: DataFrame,
                               first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Classify each (day, warehouse) of the range: missing, unexpected,
    duplicated, incomplete, extra or match. Entries are matched by id."""
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    keys = ["stock_date", "warehouse_id", "id"]
    src = (
        source.select(day_key("stock_date").alias("stock_date"), "warehouse_id", "id")
        .where(F.col("stock_date").between(first, last))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("sn"))
    )
    lk = (
        lake.select("stock_date", "warehouse_id", "id")
        .where(F.col("stock_date").between(first, last))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("ln"))
    )
    condition = [
        src["stock_date"] == lk["stock_date"],
        src["warehouse_id"] == lk["warehouse_id"],
        src["id"].eqNullSafe(lk["id"]),
    ]
    joined = src.join(lk, condition, "full_outer").select(
        F.coalesce(src["stock_date"], lk["stock_date"]).alias("stock_date"),
        F.coalesce(src["warehouse_id"], lk["warehouse_id"]).alias("warehouse_id"),
        F.coalesce("sn", F.lit(0)).alias("sn"),
        F.coalesce("ln", F.lit(0)).alias("ln"),
    )
    per_pair = joined.groupBy("stock_date", "warehouse_id").agg(
        F.sum("sn").alias("source_rows"),
        F.sum("ln").alias("lake_rows"),
        (F.max("ln") > 1).alias("dup"),
        F.max((F.col("sn") > 0) & (F.col("ln") == 0)).alias("incomplete"),
        F.max((F.col("ln") > 0) & (F.col("sn") == 0)).alias("extra"),
    )
    status = (
        F.when(F.col("lake_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "unexpected")
        .when(F.col("dup"), "duplicated")
        .when(F.col("incomplete"), "incomplete")
        .when(F.col("extra"), "extra")
        .otherwise("match")
    )
    return per_pair.select(
        "stock_date",
        "warehouse_id",
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("lake_rows").cast("bigint").alias("lake_rows"),
        status.alias("status"),
    )


def lake_freshness_by_warehouse(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Per warehouse: last source day, last lake day and source entries whose
    id is not yet in the lake."""
    last_source = source.groupBy("warehouse_id").agg(F.max(day_key("stock_date")).alias("last_source_day"))
    last_lake = lake.groupBy("warehouse_id").agg(F.max("stock_date").alias("last_lake_day"))
    landed_ids = lake.select("warehouse_id", "id").distinct()
    pending = (
        source.select("warehouse_id", "id")
        .join(landed_ids, ["warehouse_id", "id"], "left_anti")
        .groupBy("warehouse_id")
        .agg(F.count(F.lit(1)).alias("pending_rows"))
    )
    return (
        last_source.join(last_lake, "warehouse_id", "full_outer")
        .join(pending, "warehouse_id", "left")
        .select(
            "warehouse_id",
            "last_source_day",
            "last_lake_day",
            F.coalesce("pending_rows", F.lit(0)).cast("bigint").alias("pending_rows"),
        )
    )


def uncovered_source_days(source: DataFrame, lake: DataFrame, requests: DataFrame) -> DataFrame:
    """Source (warehouse, day) pairs that have no lake rows and that no valid
    request covers, with their source row count."""
    per_day = (
        source.select("warehouse_id", day_key("stock_date").alias("stock_date"))
        .groupBy("warehouse_id", "stock_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    landed = lake.select("warehouse_id", "stock_date").distinct()
    covered = request_days(requests, source).select("warehouse_id", F.col("day").alias("stock_date")).distinct()
    not_landed = per_day.join(landed, ["warehouse_id", "stock_date"], "left_anti")
    return not_landed.join(covered, ["warehouse_id", "stock_date"], "left_anti")


def lake_pending_uploads(source: DataFrame, lake: DataFrame, requests: DataFrame) -> DataFrame:
    """Per warehouse and week (Tuesday to Monday, as requests are made) the
    first and last uncovered source day, their number and their rows."""
    week = F.next_day(F.date_sub("stock_date", 7), "Tue").alias("week_start")
    return uncovered_source_days(source, lake, requests).groupBy("warehouse_id", week).agg(
        F.min("stock_date").alias("first_day"), F.max("stock_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"), F.sum("rows").alias("rows"))


def reconcile_central_with_lake(central: DataFrame, lake: DataFrame) -> DataFrame:
    """Per day and item on the days the central table has published: whether
    the latest central row and a fresh lake summary agree.

    Status is ``only_central``, ``only_lake``, ``equal`` (all six measures
    agree, a null agreeing only with a null) or ``different``.
    """
    latest = central_latest_rows(central)
    published_days = latest.select("stock_date").distinct()
    fresh = stock_summary(lake).join(published_days, "stock_date", "left_semi")
    c = latest.select("stock_date", "item_name", *[F.col(m).alias(f"c_{m}") for m in SUMMARY_COLUMNS])
    f = fresh.select("stock_date", "item_name", *[F.col(m).alias(f"f_{m}") for m in SUMMARY_COLUMNS])
    c = c.withColumn("c_seen", F.lit(True))
    f = f.withColumn("f_seen", F.lit(True))
    joined = c.join(
        f, [c["stock_date"] == f["stock_date"], c["item_name"].eqNullSafe(f["item_name"])], "full_outer"
    )
    agree = F.lit(True)
    for m in SUMMARY_COLUMNS:
        agree = agree & F.col(f"c_{m}").eqNullSafe(F.col(f"f_{m}"))
    status = (
        F.when(F.col("f_seen").isNull(), "only_central")
        .when(F.col("c_seen").isNull(), "only_lake")
        .when(agree, "equal")
        .otherwise("different")
    )
    return joined.select(
        F.coalesce(c["stock_date"], f["stock_date"]).alias("stock_date"),
        F.coalesce(c["item_name"], f["item_name"]).alias("item_name"),
        status.alias("status"),
    )
