"""Named views and SQL over them.

A DataFrame can be registered under a name for the session and queried with
Spark SQL; Catalyst plans the SQL exactly as it would the equivalent
DataFrame calls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def consolidate_warehouses(slices: list[DataFrame]) -> DataFrame:
    """Bag union of warehouse slices by column name; duplicates are kept."""
    if not slices:
        raise ValueError("no slices to consolidate")
    return reduce(lambda left, right: left.unionByName(right), slices)
