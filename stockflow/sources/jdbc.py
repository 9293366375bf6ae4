"""Stock tables held in a relational database, read and written over JDBC.

The caller supplies the connection (URL and properties such as user, password
and driver); nothing is hard-coded. Filters are Column predicates on the raw
columns, so Spark sends them to the database as a WHERE clause. Parallel
reads split a slice into id ranges taken from the slice's own bounds; the
bounds only choose split points and never filter rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Connection:
    """Where a database is and how to log in."""

    url: str
    properties: dict = field(default_factory=dict)

    def options(self) -> dict:
        return {"url": self.url, **self.properties}


def jdbc_table_scan(spark: SparkSession, conn: Connection, table: str) -> DataFrame:
    """A whole table; filters applied later are pushed to the database."""
    return spark.read.format("jdbc").options(**conn.options()).option("dbtable", table).load()


def jdbc_query_scan(spark: SparkSession, conn: Connection, sql: str, alias: str = "q") -> DataFrame:
    """The result of a query that the database evaluates as a derived table."""
    return (
        spark.read.format("jdbc").options(**conn.options())
        .option("dbtable", f"({sql}) {alias}")
        .load()
    )


def id_bounds(df: DataFrame, column: str = "id") -> tuple[int | None, int | None]:
    """Lowest and highest id of a (filtered) scan; NULLs for an empty slice.

    On a JDBC relation the aggregate is evaluated by the database when the
    source supports aggregate push-down; otherwise Spark reads one column.
    """
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def jdbc_partitioned_scan(spark: SparkSession, conn: Connection, table: str, column: str,
                          num_partitions: int, where: Column | None = None,
                          bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Read ``table`` (optionally filtered) in ``num_partitions`` id ranges
    from its lowest to one past its highest id. ``bounds`` may be given when
    already known; otherwise they are queried first. An empty slice reads
    unsplit and yields no rows. Each split holds one database connection, so
    keep ``num_partitions`` within what the database allows."""
    base = jdbc_table_scan(spark, conn, table)
    filtered = base.where(where) if where is not None else base
    low, high = bounds if bounds is not None else id_bounds(filtered, column)
    if low is None or high is None or num_partitions <= 1:
        return filtered
    scan = (
        spark.read.format("jdbc").options(**conn.options())
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(low))
        .option("upperBound", str(int(high) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
    return scan.where(where) if where is not None else scan


def slice_bounds(spark: SparkSession, conn: Connection, table: str, where: Column,
                 column: str = "id") -> dict[str, tuple[int, int]]:
    """Lowest and highest id of every warehouse's slice, from one grouped
    read of two columns (filters and the column list go to the database).
    One row per warehouse comes back to the driver."""
    rows = (
        jdbc_table_scan(spark, conn, table).where(where)
        .groupBy("warehouse_id").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .collect()
    )
    return {row["warehouse_id"]: (row["low"], row["high"]) for row in rows}


def jdbc_append(df: DataFrame, conn: Connection, table: str, column_types: str | None = None) -> None:
    """Append rows to an existing table by column name; the database assigns
    its own keys. Each task commits its own batch, so a failed job can leave a
    partial append: check rows with the rule checks first."""
    writer = df.write.format("jdbc").options(**conn.options()).option("dbtable", table).mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
