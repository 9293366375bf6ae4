"""Stock on hand: reports over each warehouse's daily position of an item.

Warehouses re-enter and correct their rows, and spell items and their own ids
in several ways. All reports here start from the same daily positions, in
which spellings are merged and every correction counts once. The rows are
shuffled by warehouse and item for that, and what follows per warehouse and
item (the latest day, a month, a window of days) needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import closing_quantity, closing_value, day_key
from stockflow.functions.text import item_key, warehouse_key

# Warehouses that report an item in several bins a day, whose rows add up.
BIN_WAREHOUSES = ("hub-0000",)
COVER_WINDOW_DAYS = 28
RECENT_DAYS, AGEING_DAYS = 30, 90

_MEASURES = ["opening_stock", "receipts", "issues", "unit_value"]
_POSITION = ["warehouse_key", "item_key"]

# DuckDB SQL for the daily positions that all reports below start from.
DAILY_POSITIONS_SQL = """
  SELECT warehouse_key, item_key, day,
         sum(opening_stock) AS opening_stock, sum(receipts) AS receipts, sum(issues) AS issues,
         sum(CAST(opening_stock AS BIGINT) + receipts - issues) AS closing_stock,
         sum((CAST(opening_stock AS BIGINT) + receipts - issues) * unit_value) AS closing_value
  FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_key, item_key, day,
             CASE WHEN warehouse_key = 'hub-0000'
                  THEN (stock_date, warehouse_id, item_name, opening_stock, receipts, issues, unit_value) END
           ORDER BY id DESC) AS place
    FROM (SELECT *, lower(trim(warehouse_id)) AS warehouse_key, lower(trim(nfc_normalize(item_name))) AS item_key,
                 CAST(stock_date AS DATE) AS day
          FROM stock_entries
          WHERE item_name IS NOT NULL AND opening_stock IS NOT NULL AND receipts IS NOT NULL
            AND issues IS NOT NULL AND unit_value IS NOT NULL))
  WHERE place = 1 GROUP BY ALL"""

# DuckDB SQL for company-wide stock with missing reports carried forward.
CARRIED_FORWARD_SQL = f"""
WITH p AS ({DAILY_POSITIONS_SQL}),
days AS (SELECT DISTINCT CAST(stock_date AS DATE) AS stock_date FROM stock_entries),
pairs AS (SELECT warehouse_key, item_key, min(day) AS first_day FROM p GROUP BY ALL),
grid AS (SELECT * FROM pairs JOIN days ON stock_date >= first_day),
held AS (SELECT g.stock_date, g.item_key, p.closing_stock, p.closing_value, p.day
         FROM grid g ASOF JOIN p ON g.warehouse_key = p.warehouse_key AND g.item_key = p.item_key AND g.stock_date >= p.day)
SELECT stock_date, item_key, CAST(sum(closing_stock) AS BIGINT) AS closing_stock,
       CAST(sum(closing_value) AS DECIMAL(38,2)) AS closing_value,
       count(*) FILTER (day = stock_date) AS reported, count(*) FILTER (day < stock_date) AS carried
FROM held GROUP BY 1, 2
"""

# DuckDB SQL for the month-end statement.
MONTHLY_STATEMENT_SQL = f"""
SELECT *, closing_stock - (opening_stock + receipts - issues) AS unexplained FROM (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, warehouse_key, item_key,
         CAST(arg_min(opening_stock, day) AS BIGINT) AS opening_stock, CAST(sum(receipts) AS BIGINT) AS receipts,
         CAST(sum(issues) AS BIGINT) AS issues, CAST(arg_max(closing_stock, day) AS BIGINT) AS closing_stock,
         CAST(arg_max(closing_value, day) AS DECIMAL(38,2)) AS closing_value
  FROM ({DAILY_POSITIONS_SQL}) GROUP BY 1, 2, 3)
"""

# DuckDB SQL for the days that stock lasts at the rate of the last 28 days.
COVER_DAYS_SQL = f"""
WITH p AS (SELECT *, max(day) OVER (PARTITION BY warehouse_key, item_key) AS last_day FROM ({DAILY_POSITIONS_SQL})),
r AS (SELECT warehouse_key, item_key, last_day, CAST(arg_max(closing_stock, day) AS BIGINT) AS closing_stock,
             CAST(sum(issues) AS DOUBLE) / count(*) AS daily_issues
      FROM p WHERE day > last_day - 28 GROUP BY 1, 2, 3)
SELECT *, CASE WHEN daily_issues > 0 THEN closing_stock / daily_issues END AS cover_days FROM r
"""

# DuckDB SQL for the age of the stock on hand, by joining each position with
# all receipts since.
STOCK_AGEING_SQL = f"""
WITH p AS ({DAILY_POSITIONS_SQL}),
l AS (SELECT warehouse_key, item_key, max(day) AS last_day, arg_max(closing_stock, day) AS stock FROM p GROUP BY 1, 2),
r AS (SELECT a.warehouse_key, a.item_key, a.day, greatest(any_value(a.receipts), 0) AS got,
             coalesce(sum(greatest(b.receipts, 0)) FILTER (b.day > a.day), 0) AS since
      FROM p a JOIN p b USING (warehouse_key, item_key) GROUP BY 1, 2, 3),
u AS (SELECT warehouse_key, item_key, last_day, stock, last_day - day AS age, least(got, greatest(stock - since, 0)) AS kept
      FROM l JOIN r USING (warehouse_key, item_key) WHERE stock > 0),
s AS (SELECT warehouse_key, item_key, last_day, CAST(stock AS BIGINT) AS closing_stock,
             CAST(coalesce(sum(kept) FILTER (age <= 30), 0) AS BIGINT) AS recent,
             CAST(coalesce(sum(kept) FILTER (age BETWEEN 31 AND 90), 0) AS BIGINT) AS ageing
      FROM u GROUP BY 1, 2, 3, 4)
SELECT *, closing_stock - recent - ageing AS old FROM s
"""


def daily_positions(source: DataFrame) -> DataFrame:
    """Per warehouse, item and day: summed opening stock, receipts, issues,
    closing stock and closing value of the rows that count.

    Rows that lack the item or a measure are ignored. The entry with the
    highest id stands for its day, warehouse and item. Warehouses that report
    bins have many rows a day; there, rows equal in all but the id count once.
    """
    complete = source.where(" and ".join(f"{name} is not null" for name in ("item_name", *_MEASURES)))
    rows = complete.withColumn("warehouse_key", warehouse_key()).withColumn("item_key", item_key()).withColumn("day", day_key())
    bin_row = F.when(F.col("warehouse_key").isin(*BIN_WAREHOUSES), F.struct("stock_date", "warehouse_id", "item_name", *_MEASURES))
    # Spread by day as well: a warehouse of many bins would fill one task.
    entries = rows.select(*_POSITION, "day", bin_row.alias("bin"), "id", *_MEASURES).repartition(*_POSITION, "day")
    counting = entries.groupBy(*_POSITION, "day", "bin").agg(F.max_by(F.struct(*_MEASURES), "id").alias("entry"))
    return counting.select(*_POSITION, "day", "entry.*").groupBy(*_POSITION, "day").agg(
        *[F.sum(F.col(name).cast("bigint")).alias(name) for name in ("opening_stock", "receipts", "issues")],
        F.sum(closing_quantity()).alias("closing_stock"), F.sum(closing_value()).cast("decimal(38,2)").alias("closing_value"))


def carried_forward_stock(source: DataFrame) -> DataFrame:
    """Company-wide stock per item and day, in which a warehouse that did not
    report keeps its last known stock.

    Each report is turned into the change it makes to the company's total, so
    warehouses are never multiplied by days: changes are summed per item and
    day, and running totals over the days give the stock. Days are those on
    which the source holds any row. ``reported`` counts the warehouses that
    reported the item, ``carried`` those whose stock was kept.
    """
    before = Window.partitionBy(*_POSITION).orderBy("day")
    changes = daily_positions(source).select(
        "item_key", "day", *[(F.col(name) - F.coalesce(F.lag(name).over(before), F.lit(0))).alias(name) for name in ("closing_stock", "closing_value")],
        F.lit(1).cast("bigint").alias("reported"), F.when(F.lag("day").over(before).isNull(), 1).otherwise(0).cast("bigint").alias("known"))
    measures = ["closing_stock", "closing_value", "reported", "known"]
    changes = changes.groupBy("item_key", "day").agg(*[F.sum(name).alias(name) for name in measures])
    # The calendar is one small array, however many rows there are.
    calendar = source.select(day_key().alias("day")).distinct().agg(F.collect_list("day")).scalar()
    items = changes.groupBy("item_key").agg(F.min("day").alias("first"))
    quiet = items.withColumn("days", calendar).select("item_key", F.explode(F.filter("days", lambda day: day >= F.col("first"))).alias("day"))
    quiet = quiet.select("item_key", "day", *[F.lit(0).cast(changes.schema[name].dataType).alias(name) for name in measures])
    daily = changes.union(quiet).repartition("item_key").groupBy("item_key", "day").agg(*[F.sum(name).alias(name) for name in measures])
    sofar = Window.partitionBy("item_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        F.col("day").alias("stock_date"), "item_key", F.sum("closing_stock").over(sofar).alias("closing_stock"),
        F.sum("closing_value").over(sofar).cast("decimal(38,2)").alias("closing_value"), "reported",
        (F.sum("known").over(sofar) - F.col("reported")).alias("carried"))


def monthly_stock_statement(source: DataFrame) -> DataFrame:
    """Per month, warehouse and item: the stock at the start of its first
    reported day, the month's movements, stock and value at the end of its
    last reported day, and the quantity that the movements do not explain.
    With a single reported day nothing is unexplained."""
    month = F.trunc("day", "month").alias("month")
    statement = daily_positions(source).groupBy(month, *_POSITION).agg(
        F.min_by("opening_stock", "day").alias("opening_stock"), F.sum("receipts").alias("receipts"), F.sum("issues").alias("issues"),
        F.max_by("closing_stock", "day").alias("closing_stock"), F.max_by("closing_value", "day").alias("closing_value"))
    explained = F.col("opening_stock") + F.col("receipts") - F.col("issues")
    return statement.withColumn("unexplained", F.col("closing_stock") - explained)


def stock_cover_days(source: DataFrame, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Per warehouse and item, how many days the stock lasts at the recent rate.

    The rate is the mean of the issues on the reported days among the
    ``window_days`` calendar days that end with the last reported one, so
    unreported days do not lower it. Without issues there is no cover.
    """
    last = F.max("day").over(Window.partitionBy(*_POSITION))
    recent = daily_positions(source).withColumn("last_day", last).where(F.date_diff("last_day", "day") < window_days)
    rates = recent.groupBy(*_POSITION, "last_day").agg(
        F.max_by("closing_stock", "day").alias("closing_stock"), (F.sum("issues").cast("double") / F.count("*")).alias("daily_issues"))
    return rates.withColumn("cover_days", F.when(F.col("daily_issues") > 0, F.col("closing_stock") / F.col("daily_issues")))


def stock_ageing(source: DataFrame) -> DataFrame:
    """Per warehouse and item with stock on hand, how long ago it came in.

    The oldest units leave first, so what is left came last: receipts are
    gone through from the last reported day backwards until they make up the
    stock. Units received up to 30 days before that day are ``recent``, up to
    90 days ``ageing``; all others, explained by a receipt or not, ``old``.
    """
    whole = Window.partitionBy(*_POSITION)
    received = F.greatest("receipts", F.lit(0))
    later = whole.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = daily_positions(source).select(
        *_POSITION, F.max("day").over(whole).alias("last_day"), F.max_by("closing_stock", "day").over(whole).alias("closing_stock"),
        "day", received.alias("received"), F.coalesce(F.sum(received).over(later), F.lit(0)).alias("since")).where("closing_stock > 0")
    kept = F.least("received", F.greatest(F.col("closing_stock") - F.col("since"), F.lit(0)))
    age = F.date_diff("last_day", "day")
    sums = days.groupBy(*_POSITION, "last_day", "closing_stock").agg(
        F.sum(F.when(age <= RECENT_DAYS, kept).otherwise(0)).alias("recent"),
        F.sum(F.when((age > RECENT_DAYS) & (age <= AGEING_DAYS), kept).otherwise(0)).alias("ageing"))
    return sums.withColumn("old", F.col("closing_stock") - F.col("recent") - F.col("ageing"))
