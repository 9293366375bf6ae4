"""Preparing rows for groups that hold few rows each."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Bounds the rows that one task groups, and with them its memory.
ROWS_PER_PARTITION = 250_000


def gather_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal keys into one partition before they are grouped.

    Meant for keys that seldom repeat. Combining such rows in the scan tasks
    first removes hardly any, but keeps a whole scan task's rows in memory, and
    a distinct count would shuffle them twice. The number of partitions grows
    with the number of rows; small inputs are left to adaptive execution.
    """
    partitions = -(-rows.count() // ROWS_PER_PARTITION)
    return rows.repartition(*keys) if partitions < 2 else rows.repartition(partitions, *keys)
