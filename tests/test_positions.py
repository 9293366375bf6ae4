"""Stock positions and empty lakes on rows worked out by hand."""

from stockflow.operators.positions import current_stock_positions
from stockflow.plans.aggregate import aggregate_new_keys, aggregate_stock, upsert_summary
from helpers import stock_rows


def test_last_entry_of_a_day_stands_and_bins_add_up(spark):
    day = "2022-03-07 00:00:00"
    rows = stock_rows(spark, [
        (1, day, "W-1", "pen", 10, 0, 0, "2.00"), (2, day, "W-1", "pen", 10, 0, 0, "2.00"),  # entered twice
        (3, day, "W-2", "pen", 10, 0, 0, "2.00"), (4, day, "W-2", "pen", 12, 0, 0, "2.00"),  # corrected to twelve
        (5, day, "HUB-0000", "pen", 3, 1, 0, "2.00"), (6, day, "HUB-0000", "pen", 5, 0, 2, "2.00"),  # two bins
    ])
    found = {row["warehouse_id"]: row["closing_stock"] for row in current_stock_positions(rows).collect()}
    assert found == {"W-1": 10, "W-2": 12, "HUB-0000": 7}


def test_an_empty_lake_has_an_empty_summary(spark, tmp_path):
    for run in (aggregate_stock, aggregate_new_keys, upsert_summary):
        result = run(spark, str(tmp_path / "no-lake"), str(tmp_path / run.__name__), str(tmp_path / "rejects"))
        assert result.lake_rows == 0 and result.summary.count() == 0
