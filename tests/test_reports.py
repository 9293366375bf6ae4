"""Reports without SQL checked against brute force in plain Python, and the
approximate reports against their error bounds."""

import math
import unicodedata
from collections import defaultdict

import pytest
from stockflow.operators.duplicates import item_name_variants, warehouse_id_variants
from stockflow.operators.timeline import late_entries
from stockflow.plans import reports
from stockflow.sources.tables import read_stock_entries


def _key(name):
    return None if name is None else unicodedata.normalize("NFC", name).strip().lower()


def test_spelling_variants_match_brute_force(spark, tiny):
    source = read_stock_entries(spark, tiny)
    rows = source.collect()
    spellings = defaultdict(set)
    for r in rows:
        if r["item_name"] is not None:
            spellings[_key(r["item_name"])].add(r["item_name"])
    expected = {(k, n) for k, names in spellings.items() if len(names) > 1 for n in names}
    got = {(r["item_key"], r["item_name"]) for r in item_name_variants(source).collect()}
    assert got == expected
    ids = defaultdict(set)
    for r in rows:
        ids[r["warehouse_id"].strip().lower()].add(r["warehouse_id"])
    expected = {(k, w) for k, ws in ids.items() if len(ws) > 1 for w in ws}
    got = {(r["warehouse_key"], r["warehouse_id"]) for r in warehouse_id_variants(source).collect()}
    assert got == expected


def test_late_entries_do_not_depend_on_the_id_block(spark, tiny):
    source = read_stock_entries(spark, tiny)
    whole = sorted(tuple(r) for r in late_entries(source).collect())
    assert whole == sorted(tuple(r) for r in late_entries(source, block=7).collect())
    assert whole


def test_approx_percentiles_are_within_the_rank_bound(spark, tiny):
    result = reports.approx_closing_value_percentiles(spark, tiny)
    source = read_stock_entries(spark, tiny)
    values = defaultdict(list)
    for r in source.collect():
        if r["item_name"] is None or None in (r["opening_stock"], r["receipts"], r["issues"], r["unit_value"]):
            continue
        values[r["item_name"]].append((r["opening_stock"] + r["receipts"] - r["issues"]) * r["unit_value"])
    rows = result.collect()
    assert len(rows) == len(values)
    for r in rows:
        ordered = sorted(values[r["item_name"]])
        n = len(ordered)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            positions = [k for k in range(1, n + 1) if ordered[k - 1] == got]
            assert positions, (r["item_name"], q, got)
            assert min(abs(k - target) for k in positions) <= slack


@pytest.mark.parametrize("name", ["approx_distinct_items_per_day", "approx_warehouses_per_item"])
def test_approx_reports_have_their_columns(spark, tiny, name):
    df = getattr(reports, name)(spark, tiny)
    assert dict(df.dtypes)[df.columns[1]] == "double"
