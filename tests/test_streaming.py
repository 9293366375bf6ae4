"""Streaming jobs: restarts neither lose nor repeat rows, copies of a visit
event count once, and the visit reports match brute force."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stockflow import schemas
from stockflow.sources.tables import table_path
from stockflow.streaming import visits


def _split_table(source_file, folder, parts):
    """Write the rows of one Parquet file as ``parts`` files, in row order."""
    table = pq.read_table(source_file)
    size = -(-table.num_rows // parts)
    folder.mkdir()
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), str(folder / f"part-{i}.parquet"))
    return str(folder)


def _visit_file(folder, name, rows):
    import pyarrow as pa

    folder.mkdir(exist_ok=True)
    columns = list(zip(*rows))
    table = pa.table(
        {
            "event_id": pa.array(columns[0], pa.int64()),
            "event_time": pa.array(columns[1], pa.timestamp("us")),
            "ingest_time": pa.array(columns[2], pa.timestamp("us")),
            "visitor_id": pa.array(columns[3], pa.string()),
            "last_action": pa.array(columns[4], pa.string()),
            "duration": pa.array(columns[5], pa.int32()),
        }
    )
    pq.write_table(table, str(folder / name))


@pytest.fixture()
def entries_stream(tiny, tmp_path):
    return _split_table(table_path(tiny, "stock_entries"), tmp_path / "entries", 3)


T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_visit_copies_count_once_as_the_earliest(spark, tmp_path):
    folder = tmp_path / "visits"
    # made-up visit messages: event 1 arrives twice in the first file (the
    # later copy with another duration) and again in the second file
    _visit_file(folder, "a.parquet", [
        (1, _at(0), _at(5), "v1", "Home", 700),
        (1, _at(0), _at(9), "v1", "Home", 10),
        (2, _at(30), _at(31), "v2", "Search", 20),
    ])
    _visit_file(folder, "b.parquet", [
        (1, _at(0), _at(50), "v1", "Home", 900),
        (3, _at(0), _at(1200), "v3", "Catalog", 5),
    ])
    out, cp = str(tmp_path / "dedup"), str(tmp_path / "cp")
    visits.deduplicate_visits(spark, str(folder), out, cp, max_files_per_trigger=1)
    rows = {r["event_id"]: (r["ingest_time"], r["duration"]) for r in visits.read_deduplicated(spark, out).collect()}
    assert rows == {1: (_at(5), 700), 2: (_at(31), 20), 3: (_at(1200), 5)}

    topic = str(tmp_path / "long")
    visits.route_long_last_actions(spark, out, topic, 600)
    assert [r["event_id"] for r in visits.read_long_last_actions(spark, topic).collect()] == [1]

    late = str(tmp_path / "late")
    visits.report_late_visits(spark, out, late)
    assert [(r["event_id"], r["delay_us"]) for r in visits.read_late_visits(spark, late).collect()] == [
        (3, 1_200_000_000)]


def test_an_earlier_copy_read_later_corrects_all_reports(spark, tmp_path):
    folder = tmp_path / "visits"
    # made-up visit messages: the earlier copies of events 1 and 2 come second
    _visit_file(folder, "a.parquet", [
        (1, _at(0), _at(900), "v1", "Home", 700), (2, _at(0), _at(9), "v2", "Cart", 10), (3, _at(5), _at(9), "v3", "Cart", 4)])
    out, cp = str(tmp_path / "dedup"), str(tmp_path / "cp")
    places = {name: str(tmp_path / name) for name in ("long", "late", "stats")}

    def reports():
        visits.route_long_last_actions(spark, out, places["long"], 600)
        visits.report_late_visits(spark, out, places["late"])
        visits.maintain_visit_stats(spark, out, places["stats"])
        return ([r["event_id"] for r in visits.read_long_last_actions(spark, places["long"]).collect()],
                [r["event_id"] for r in visits.read_late_visits(spark, places["late"]).collect()],
                {r["last_action"]: r["duration"] for r in visits.read_visit_stats(spark, places["stats"]).collect()})

    visits.deduplicate_visits(spark, str(folder), out, cp)
    assert reports() == reports() == ([1], [1], {"Home": 700, "Cart": 14})
    _visit_file(folder, "b.parquet", [(1, _at(0), _at(5), "v1", "Home", 30), (2, _at(0), _at(8), "v2", "Cart", 800), (3, _at(5), _at(10), "v3", "Cart", 5)])
    visits.deduplicate_visits(spark, str(folder), out, cp)
    assert reports() == ([2], [], {"Home": 30, "Cart": 804})
    visits.compact_visits(spark, out)
    rows = {r["event_id"]: (r["ingest_time"], r["duration"]) for r in visits.read_deduplicated(spark, out).collect()}
    assert rows == {1: (_at(5), 30), 2: (_at(8), 800), 3: (_at(9), 4)}


def test_visit_stats_intervals_are_aligned_to_midnight(spark, tmp_path):
    folder = tmp_path / "visits"
    day = dt.datetime(2024, 3, 1)
    # made-up messages around the first 7-minute boundaries of a day
    _visit_file(folder, "a.parquet", [
        (1, day + dt.timedelta(minutes=6, seconds=59), day + dt.timedelta(minutes=8), "v", "Home", 5),
        (2, day + dt.timedelta(minutes=7), day + dt.timedelta(minutes=8), "v", "Home", 7),
        (3, day + dt.timedelta(minutes=13), day + dt.timedelta(minutes=14), "v", "Home", None),
        (4, day + dt.timedelta(minutes=14), day + dt.timedelta(minutes=15), "v", None, -3),
    ])
    events, out = str(tmp_path / "events"), str(tmp_path / "stats")
    visits.deduplicate_visits(spark, str(folder), events, str(tmp_path / "cp"))
    visits.maintain_visit_stats(spark, events, out, dt.timedelta(minutes=7))
    got = sorted((r["interval_timestamp"], r["last_action"] or "", r["duration"])
                 for r in visits.read_visit_stats(spark, out).collect())
    assert got == [
        (day, "Home", 5),
        (day + dt.timedelta(minutes=7), "Home", 7),
        (day + dt.timedelta(minutes=14), "", -3),
    ]


def test_abandoned_carts_are_sessions_ending_in_the_cart(spark, tmp_path):
    folder = tmp_path / "visits"
    # made-up visits: v1 leaves with a cart, v2 checks out, v3 returns to the
    # cart after a long gap; a late message from v9 moves the watermark on
    _visit_file(folder, "a.parquet", [
        (1, _at(0), _at(1), "v1", "Home", 5),
        (2, _at(60), _at(61), "v1", " shoppingcart", 5),
        (3, _at(0), _at(1), "v2", "ShoppingCart", 5),
        (4, _at(120), _at(121), "v2", "Checkout", 5),
        (5, _at(0), _at(1), "v3", "ShoppingCart", 5),
        (6, _at(7200), _at(7201), "v3", "Home", 5),
        (7, _at(20000), _at(20001), "v9", "Home", 5),
    ])
    topic, cp = str(tmp_path / "carts"), str(tmp_path / "cp")
    visits.route_abandoned_carts(spark, str(folder), topic, cp)
    visits.route_abandoned_carts(spark, str(folder), topic, cp)
    got = sorted((r["visitor_id"], r["cart_at"]) for r in visits.read_abandoned_carts(spark, topic).collect())
    assert got == [("v1", _at(60)), ("v3", _at(0))]


def test_daily_visitor_estimate_is_close(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out, cp = str(tmp_path / "visitors"), str(tmp_path / "cp")
    visits.estimate_daily_visitors(spark, table_path(folder, "visit_events") + "*", out, cp)
    est = visits.read_daily_visitors(spark, out)
    events = spark.read.schema(schemas.VISIT_EVENT_SCHEMA).parquet(table_path(folder, "visit_events"))
    exact = events.groupBy(F.to_date("event_time").alias("visit_date")).agg(F.countDistinct("visitor_id").alias("x"))
    joined = est.join(exact, "visit_date").collect()
    assert len(joined) == exact.count() == est.count()
    for r in joined:
        assert abs(r["visitors_estimate"] - r["x"]) <= 0.05 * r["x"]


def test_compacting_visits_keeps_the_statistics(spark, tmp_path):
    folder = tmp_path / "visits"
    day = dt.datetime(2024, 3, 1)
    # made-up messages in two files, the second adding to an interval of the first
    _visit_file(folder, "a.parquet", [
        (1, day + dt.timedelta(minutes=1), day + dt.timedelta(minutes=2), "v", "Home", 5),
        (2, day + dt.timedelta(minutes=1, seconds=30), day + dt.timedelta(minutes=2), "v", "Home", None),
    ])
    _visit_file(folder, "b.parquet", [
        (3, day + dt.timedelta(minutes=1, seconds=10), day + dt.timedelta(minutes=9), "w", "Home", 7),
        (4, day + dt.timedelta(minutes=3), day + dt.timedelta(minutes=9), "w", "Cart", None),
    ])
    events, out, cp = str(tmp_path / "events"), str(tmp_path / "stats"), str(tmp_path / "cp")
    visits.deduplicate_visits(spark, str(folder), events, cp, max_files_per_trigger=1, max_batches=1)
    visits.compact_visits(spark, events)
    visits.maintain_visit_stats(spark, events, out)
    visits.deduplicate_visits(spark, str(folder), events, cp, max_files_per_trigger=1)
    visits.compact_visits(spark, events)
    visits.maintain_visit_stats(spark, events, out)
    found = sorted((r["interval_timestamp"], r["last_action"], r["duration"]) for r in visits.read_visit_stats(spark, out).collect())
    assert found == [(day + dt.timedelta(minutes=1), "Home", 12), (day + dt.timedelta(minutes=3), "Cart", None)]
