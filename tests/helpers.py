"""Helpers shared by the tests: small stock tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from stockflow import schemas

# The golden fixture: made-up stock rows whose results are worked out by hand.
# Uploads take 14 to 17 March for the listed warehouses: row 9 is past midnight
# on the last day, row 10 lies before the first and row 11 belongs elsewhere.
GOLDEN_ROWS = [
    (1, "2023-03-14 00:00:00", "Dock 4", "Rope", 120, 0, 35, "2.40"),
    (2, "2023-03-14 00:00:00", "Hillside", "Valve", 6, 14, 2, "31.05"),
    (3, "2023-03-15 00:00:00", "Dock 4", "Rope", 85, 60, 10, "2.40"),
    (4, "2023-03-15 00:00:00", "Hillside", "Rope", 12, 0, 12, "2.65"),
    (5, "2023-03-15 00:00:00", "Mill Lane", "Rope", 3, 0, 4, "2.50"),
    (6, "2023-03-15 00:00:00", "Mill Lane", "Paint", 9, 5, 1, "18.20"),
    (7, "2023-03-16 00:00:00", "Hillside", "Valve", 18, 0, 25, "31.05"),
    (8, "2023-03-17 00:00:00", "Dock 4", "Paint", 0, 44, 4, "17.95"),
    (9, "2023-03-17 14:05:00", "Mill Lane", "Paint", 13, 0, 3, "18.20"),
    (10, "2023-03-13 00:00:00", "Hillside", "Valve", 6, 0, 0, "31.05"),
    (11, "2023-03-16 00:00:00", "Annex", "Rope", 70, 0, 20, "2.40"),
]
GOLDEN_WAREHOUSES = ["Dock 4", "Hillside", "Mill Lane"]
GOLDEN_DAYS = ("2023-03-14", "2023-03-17")


def stock_rows(spark, rows):
    """A source table from (id, 'YYYY-MM-DD HH:MM:SS', warehouse, item,
    opening, receipts, issues, 'unit value') tuples; None stays null."""
    parsed = [
        (
            r[0],
            None if r[1] is None else dt.datetime.fromisoformat(r[1]),
            r[2],
            r[3],
            r[4],
            r[5],
            r[6],
            None if r[7] is None else decimal.Decimal(r[7]),
        )
        for r in rows
    ]
    return spark.createDataFrame(parsed, schemas.SOURCE_SCHEMA)


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, sorted((tuple(norm(v) for v in r) for r in result.fetchall()), key=_key)


def assert_matches_sql(df, folder, sql):
    columns, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == columns
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
