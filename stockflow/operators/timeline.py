"""Entry order and day coverage of each warehouse.

Late entries need a running maximum in id order per warehouse. A plain window
over one warehouse would sort all of its rows in one task, and one warehouse
may hold a third of the data, so the scan is done in two levels: ids are cut
into fixed-width blocks, each (warehouse, block) is scanned on its own and
the maxima of all earlier blocks are added from a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import day_key

# Width of an id block; a block of one warehouse holds at most this many rows.
ID_BLOCK = 1 << 20

# DuckDB SQL for late source entries.
LATE_ENTRIES_SQL = """
WITH r AS (
  SELECT id, warehouse_id, CAST(stock_date AS DATE) AS stock_date,
         max(CAST(stock_date AS DATE)) OVER (PARTITION BY warehouse_id ORDER BY id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS entered_after
  FROM stock_entries
)
SELECT id, warehouse_id, stock_date, entered_after,
       CAST(date_diff('day', stock_date, entered_after) AS INTEGER) AS days_late
FROM r WHERE entered_after > stock_date
"""

# DuckDB SQL for unreported days between a warehouse's first and last day.
WAREHOUSE_DAY_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT warehouse_id, CAST(stock_date AS DATE) AS day FROM stock_entries
), b AS (
  SELECT warehouse_id, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY 1
), all_days AS (
  SELECT warehouse_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM b
)
SELECT a.warehouse_id, a.day AS stock_date
FROM all_days a ANTI JOIN d USING (warehouse_id, day)
"""


def running_max_before(df: DataFrame, partition: str, order: str, value: str, alias: str,
                       block: int = ID_BLOCK) -> DataFrame:
    """Add ``alias``: the max of ``value`` over rows of the same ``partition``
    with a smaller ``order`` (a non-negative integer, unique per partition)."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    block_max = blocked.groupBy(partition, "_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.withColumn("_carry", F.max("_block_max").over(earlier)).drop("_block_max")
    inside = Window.partitionBy(partition, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_within", F.max(value).over(inside))
    return (
        within.join(carried, [partition, "_block"], "left")
        .withColumn(alias, F.greatest("_within", "_carry"))
        .drop("_block", "_within", "_carry")
    )


def late_entries(source: DataFrame, block: int = ID_BLOCK) -> DataFrame:
    """Rows entered after a later stock day of the same warehouse had already
    been entered, with that day and how many days late they are."""
    rows = source.select("id", "warehouse_id", day_key("stock_date").alias("stock_date"))
    scanned = running_max_before(rows, "warehouse_id", "id", "stock_date", "entered_after", block)
    return (
        scanned.where(F.col("entered_after") > F.col("stock_date"))
        .select(
            "id",
            "warehouse_id",
            "stock_date",
            "entered_after",
            F.datediff("entered_after", "stock_date").cast("int").alias("days_late"),
        )
    )


def warehouse_day_gaps(source: DataFrame) -> DataFrame:
    """Days strictly between a warehouse's first and last reported day on
    which it reported nothing.

    Rows are reduced to distinct (warehouse, day) pairs first, so the window
    that finds each next reported day runs over at most one row per day.
    """
    days = source.select("warehouse_id", day_key("stock_date").alias("day")).distinct()
    following = Window.partitionBy("warehouse_id").orderBy("day")
    gaps = (
        days.withColumn("next_day", F.lead("day").over(following))
        .where(F.datediff("next_day", "day") > 1)
    )
    return gaps.select(
        "warehouse_id",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("stock_date"),
    )
