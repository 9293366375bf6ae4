"""Database sources fail loudly instead of silently dropping a warehouse."""

import pytest
from stockflow.sources.jdbc import Connection, jdbc_table_scan

# A made-up URL with no JDBC driver behind it: nothing is contacted.
UNREACHABLE = Connection("jdbc:nodriver://warehouse.invalid/stock", {"user": "reader"})


def test_an_unreachable_database_raises(spark):
    with pytest.raises(Exception):
        jdbc_table_scan(spark, UNREACHABLE, "daily_entries").count()
