"""Lake round trips, reruns, compaction, deduplication and replay-safe
appends."""

import pytest
from pyspark.sql import functions as F

from helpers import stock_rows
from stockflow import schemas
from stockflow.sources.lake import (
    APPEND,
    REPLACE,
    compact_lake,
    dedupe_lake,
    fold_landed,
    land_once,
    partition_file_counts,
    read_lake,
    to_lake_rows,
    write_lake,
)

ROWS = [
    (1, "2021-06-01 00:00:00", "007", "Pen", 1, 2, 0, "1.00"),
    (2, "2021-06-01 00:00:00", "7", "Pen", 3, 4, 1, "1.00"),
    (3, "2021-06-02 00:00:00", "O'Hare", "Ink", 5, 0, 2, "2.50"),
    (4, "2021-06-02 00:00:00", "O'Hare", None, None, 0, 2, None),
]


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_round_trip_keeps_text_ids_and_types(spark, tmp_path):
    lake = str(tmp_path / "lake")
    rows = to_lake_rows(stock_rows(spark, ROWS))
    assert write_lake(rows, lake) == 4
    back = read_lake(spark, lake)
    assert back.schema == schemas.LAKE_SCHEMA
    assert sorted(r["warehouse_id"] for r in back.collect()) == ["007", "7", "O'Hare", "O'Hare"]
    assert _multiset(back) == _multiset(rows)


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    lake = str(tmp_path / "lake")
    rows = to_lake_rows(stock_rows(spark, ROWS))
    for _ in range(3):
        write_lake(rows, lake)
    before = _multiset(read_lake(spark, lake))
    assert partition_file_counts(spark, lake).agg(F.max("files")).first()[0] == 3
    compact_lake(spark, lake, str(tmp_path / "staging"))
    assert _multiset(read_lake(spark, lake)) == before
    assert partition_file_counts(spark, lake).agg(F.max("files")).first()[0] == 1


def test_directories_get_one_file_each_however_many_rows_share_a_shuffle_partition(spark, tmp_path):
    lake = str(tmp_path / "lake")
    rows = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "sha1(string(id)) item_name", "1 opening_stock", "2 receipts", "0 issues", "CAST(1 AS DECIMAL(10,2)) unit_value",
        "date_add(DATE'2021-06-01', CAST(id % 5 AS INT)) stock_date", "CAST(id % 3 AS STRING) warehouse_id")
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert write_lake(rows, lake) == 20_000
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    counts = partition_file_counts(spark, lake)
    assert (counts.count(), counts.agg(F.max("files")).first()[0]) == (15, 1)


def test_writes_create_nothing_but_one_data_file_per_directory(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).selectExpr(
        "id", "'Rope' item_name", "1 opening_stock", "2 receipts", "0 issues", "CAST(1 AS DECIMAL(10,2)) unit_value",
        "DATE'2021-06-01' stock_date", "CAST(id % 20 AS STRING) warehouse_id")
    lake = tmp_path / "lake"
    for mode in (APPEND, REPLACE):
        assert write_lake(rows, str(lake), mode) == 40
        assert len([f for f in lake.glob("stock_date=*/warehouse_id=*/*") if f.is_file()]) == 20
        assert not list(lake.glob("stock_date=*/warehouse_id=*/.*.crc"))
    land_once(rows, str(lake), "a")
    assert not list((tmp_path / "lake-landed/rows").glob("*/*/*/.*.crc"))
    assert read_lake(spark, str(lake)).count() == 80


def test_dedupe_rewrites_only_repeated_partitions(spark, tmp_path):
    lake = str(tmp_path / "lake")
    rows = to_lake_rows(stock_rows(spark, ROWS))
    write_lake(rows, lake)
    write_lake(rows.where(F.col("id") == 3), lake)
    report = dedupe_lake(spark, lake, str(tmp_path / "staging"))
    copies = {r["id"]: r["copies"] for r in report.collect()}
    assert copies == {1: 1, 2: 1, 3: 2, 4: 1}
    assert _multiset(read_lake(spark, lake)) == _multiset(rows)


def test_a_landed_batch_counts_once_and_writes_only_its_rows(spark, tmp_path):
    lake = str(tmp_path / "lake")
    rows = to_lake_rows(stock_rows(spark, ROWS))
    write_lake(rows.where("id < 2"), lake)
    for _ in range(2):
        land_once(rows.where("id >= 2"), lake, "batch-1")
    assert _multiset(read_lake(spark, lake)) == _multiset(rows)
    assert spark.read.parquet(f"{lake}-landed/rows").count() == rows.where("id >= 2").count()


@pytest.mark.parametrize("stop_at", [None, "overwrite", "mark"])
def test_folding_landed_batches_survives_a_stop(spark, tmp_path, monkeypatch, stop_at):
    from stockflow.sources import lake as module

    lake = str(tmp_path / "lake")
    rows = to_lake_rows(stock_rows(spark, ROWS))
    write_lake(rows, lake)
    land_once(rows.where("id < 3"), lake, "a")
    land_once(rows.where("id = 2"), lake, "b")
    expected = _multiset(rows.union(rows.where("id < 3")).union(rows.where("id = 2")))

    def stop(*_):
        raise KeyboardInterrupt

    original = module.write_marker
    stops = {"overwrite": ("_write", stop), "mark": ("write_marker", lambda s, prefix, value: stop() if "/folded/" in prefix else original(s, prefix, value))}
    if stop_at:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(module, *stops[stop_at])
            fold_landed(spark, lake)
    fold_landed(spark, lake)
    fold_landed(spark, lake)
    assert _multiset(read_lake(spark, lake)) == expected
    assert _multiset(spark.read.parquet(lake).select(rows.columns)) == expected
