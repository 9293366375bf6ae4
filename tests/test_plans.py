"""Plan shapes: filters reach the scan, summaries shuffle once, day ranges
prune partitions."""

import re

import pytest

from helpers import GOLDEN_ROWS, stock_rows
from stockflow.functions.columns import in_date_range
from stockflow.operators.duplicates import dedupe_stock_entries, duplicate_stock_keys
from stockflow.sources.tables import read_stock_entries


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_date_range_reaches_the_parquet_scan(spark, tiny, capsys):
    source = read_stock_entries(spark, tiny)
    plan = _plan(source.where(in_date_range("2024-04-30", "2024-12-31")), capsys)
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(stock_date" in pushed and "LessThanOrEqual(stock_date" in pushed
    plan = _plan(source.where(in_date_range("2024-04-30", "2024-12-31", whole_days=True)), capsys)
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "LessThan(stock_date" in pushed


@pytest.mark.parametrize("query, shuffles", [
    (dedupe_stock_entries, 1), (duplicate_stock_keys, 1)])
def test_rows_of_small_groups_are_shuffled_before_they_are_grouped(spark, capsys, query, shuffles):
    plan = _plan(query(stock_rows(spark, GOLDEN_ROWS)), capsys)
    nodes = [line.split(" ", 1)[1].strip() for line in plan.splitlines() if re.match(r"^\(\d+\) ", line)]
    assert nodes.count("Exchange") == shuffles
    assert nodes.index("Exchange") < nodes.index("HashAggregate")
