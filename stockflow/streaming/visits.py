"""The website-visit topic: deduplication, routing and statistics.

A message may be delivered more than once; all copies share the event id and
the earliest-arriving one (lowest ``ingest_time``) is the message. One stream
deduplicates the topic: its checkpointed state keeps the earliest copy of
every event, and each micro-batch publishes the events whose earliest copy
came with it. An earlier copy that is read later thus replaces the one
published before. The reports on single events and the statistics are derived
from that shared output, so they follow its corrections and keep no state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow import schemas
from stockflow.streaming.common import BatchLog, latest_rows, run, stream_source

EVENT_COLUMNS = [f.name for f in schemas.VISIT_EVENT_SCHEMA.fields]
_MESSAGE_COLUMNS = [c for c in EVENT_COLUMNS if c != "event_id"]
# Which copy of an event is kept: the earliest ingest_time; copies arriving at
# the same instant are the same message, and the rest of the row (nulls
# first) only makes the pick deterministic.
_ARRIVAL_ORDER = ["ingest_time", "event_time", "visitor_id", "last_action", "duration"]

LONG_ACTION_SCHEMA = T.StructType(
    [f for f in schemas.VISIT_EVENT_SCHEMA.fields if f.name != "ingest_time"]
)
LATE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
        T.StructField("delay_us", T.LongType()),
    ]
)
VISIT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("interval_timestamp", T.TimestampNTZType()),
        T.StructField("last_action", T.StringType()),
        T.StructField("duration", T.LongType()),
    ]
)
VISITORS_SCHEMA = T.StructType(
    [T.StructField("visit_date", T.DateType()), T.StructField("visitors_estimate", T.DoubleType())]
)
CART_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("cart_at", T.TimestampNTZType()),
        T.StructField("messages", T.LongType()),
    ]
)

# How late a message may be and still be reported on time.
LATE_AFTER_US = 600_000_000


def earliest_copies(events: DataFrame) -> DataFrame:
    """Streaming state per event id: its earliest copy, with the clock of the
    micro-batch it came in (constant within one), and that of the last sighting."""
    return events.withColumn("seen_at", F.current_timestamp()).groupBy("event_id").agg(
        F.min_by(F.struct(*_MESSAGE_COLUMNS, "seen_at"), F.struct(*_ARRIVAL_ORDER)).alias("m"),
        F.max("seen_at").alias("last_seen"),
    )


def changed_events(updated: DataFrame) -> DataFrame:
    """From one micro-batch of updated state, the events that are new or
    whose earliest copy it brought."""
    return updated.where(F.col("m.seen_at") == F.col("last_seen")).select(
        "event_id", *[F.col(f"m.{c}").alias(c) for c in _MESSAGE_COLUMNS]
    )


def deduplicate_visits(spark: SparkSession, source_path: str, output_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, max_batches: int | None = None) -> None:
    """Publish every event as its earliest-arriving copy, and publish it again
    when a still earlier copy is read."""
    events = stream_source(spark, source_path, schemas.VISIT_EVENT_SCHEMA, max_files_per_trigger)
    log = BatchLog(output_path)
    writer = earliest_copies(events).writeStream.outputMode("update").foreachBatch(log.sink(lambda batch, _: changed_events(batch)))
    run(writer, checkpoint, max_batches=max_batches)


def read_deduplicated(spark: SparkSession, visits_path: str) -> DataFrame:
    """Every event once, in its latest published form."""
    return BatchLog(visits_path).latest(spark, schemas.VISIT_EVENT_SCHEMA, ["event_id"]).drop("batch_id")


def compact_visits(spark: SparkSession, visits_path: str) -> int | None:
    """Fold the published batches into one snapshot with one row per event."""
    schema = schemas.VISIT_EVENT_SCHEMA
    return BatchLog(visits_path).compact(spark, schema, lambda rows: latest_rows(rows, schema, ["event_id"]))


def _publish(spark: SparkSession, visits_path: str, output_path: str, report: Callable[[DataFrame], DataFrame]) -> None:
    """Replace an output by the report over all deduplicated events, unless it
    is up to date."""
    upto = BatchLog(visits_path).last_batch(spark)
    if upto is not None:
        BatchLog(output_path).replace(report(read_deduplicated(spark, visits_path)), upto)


def route_long_last_actions(spark: SparkSession, visits_path: str, topic_path: str, threshold_seconds: int = 600) -> None:
    """Publish each deduplicated event whose last action lasted longer than
    the threshold to the long-last-action topic, once."""
    _publish(spark, visits_path, topic_path,
             lambda rows: rows.where(F.col("duration") > threshold_seconds).select(*LONG_ACTION_SCHEMA.fieldNames()))


def read_long_last_actions(spark: SparkSession, topic_path: str) -> DataFrame:
    return BatchLog(topic_path).read(spark, LONG_ACTION_SCHEMA).drop("batch_id")


def delay_micros(later: str, earlier: str) -> Column:
    """Microseconds from ``earlier`` to ``later`` (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later))


def report_late_visits(spark: SparkSession, visits_path: str, output_path: str, late_after_us: int = LATE_AFTER_US) -> None:
    """Report deduplicated events that arrived more than ``late_after_us``
    after they happened."""
    delay = delay_micros("ingest_time", "event_time")
    _publish(spark, visits_path, output_path,
             lambda rows: rows.withColumn("delay_us", delay).where(F.col("delay_us") > late_after_us).select(*LATE_EVENT_SCHEMA.fieldNames()))


def read_late_visits(spark: SparkSession, output_path: str) -> DataFrame:
    return BatchLog(output_path).read(spark, LATE_EVENT_SCHEMA).drop("batch_id")


def interval_start(column: str, interval: dt.timedelta) -> Column:
    """Start of the interval of length ``interval``, aligned to midnight,
    that contains the timestamp ``column``."""
    micros = int(interval.total_seconds() * 1_000_000)
    if micros <= 0:
        raise ValueError("interval must be positive")
    ts = F.col(column)
    midnight = F.to_date(ts).cast("timestamp_ntz")
    into_day = F.timestamp_diff("MICROSECOND", midnight, ts)
    return F.timestamp_add("MICROSECOND", F.floor(into_day / F.lit(micros)) * F.lit(micros), midnight)


def visit_stats(rows: DataFrame, interval: dt.timedelta) -> DataFrame:
    """Summed durations per interval and last action of the given events."""
    return (
        rows.withColumn("interval_timestamp", interval_start("event_time", interval))
        .groupBy("interval_timestamp", "last_action")
        .agg(F.sum(F.col("duration").cast("bigint")).alias("duration"))
    )


def maintain_visit_stats(spark: SparkSession, visits_path: str, stats_path: str, interval: dt.timedelta = dt.timedelta(minutes=1)) -> None:
    """Bring the visit statistics table up to date with the deduplicated
    events. Late events count in their own interval."""
    _publish(spark, visits_path, stats_path, lambda rows: visit_stats(rows, interval))


def read_visit_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    return BatchLog(stats_path).read(spark, VISIT_STATS_SCHEMA).drop("batch_id")


def estimate_daily_visitors(spark: SparkSession, source_path: str, output_path: str, checkpoint: str,
                            rsd: float = 0.01, max_files_per_trigger: int | None = None,
                            max_batches: int | None = None) -> None:
    """Keep a HyperLogLog estimate of distinct visitors per day of event time.
    Redelivered messages repeat a visitor and cannot change it."""
    events = stream_source(spark, source_path, schemas.VISIT_EVENT_SCHEMA, max_files_per_trigger)
    estimates = (
        events.select(F.to_date("event_time").alias("visit_date"), "visitor_id")
        .groupBy("visit_date")
        .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_estimate"))
    )
    log = BatchLog(output_path)
    run(estimates.writeStream.outputMode("update").foreachBatch(log.sink(lambda b, _: b)), checkpoint, max_batches=max_batches)


def read_daily_visitors(spark: SparkSession, output_path: str) -> DataFrame:
    return BatchLog(output_path).latest(spark, VISITORS_SCHEMA, ["visit_date"]).drop("batch_id")


def normalized_action() -> Column:
    """A last action compared without case or outer blanks."""
    return F.lower(F.trim(F.col("last_action")))


def route_abandoned_carts(spark: SparkSession, source_path: str, topic_path: str, checkpoint: str,
                          session_gap: str = "30 minutes", lateness: str = "1 hour",
                          max_files_per_trigger: int | None = None, max_batches: int | None = None) -> None:
    """Publish visits that ended with items in the shopping cart.

    A visit is a session of one visitor's events with no gap longer than
    ``session_gap``. When the event-time watermark (``lateness`` behind the
    latest event) passes the end of a session, the session is closed; it is
    an abandoned cart when its last action (by event time) is the shopping
    cart. Each closed session is emitted once, so the topic gets each
    abandoned visit once; state is dropped after emission.
    """
    events = stream_source(spark, source_path, schemas.VISIT_EVENT_SCHEMA, max_files_per_trigger)
    sessions = (
        events.where(F.col("visitor_id").isNotNull())
        .withColumn("event_at", F.col("event_time").cast("timestamp"))
        .withWatermark("event_at", lateness)
        .groupBy("visitor_id", F.session_window("event_at", session_gap).alias("session"))
        .agg(
            F.max_by(normalized_action(), F.col("event_time")).alias("final_action"),
            F.max("event_time").alias("cart_at"),
            F.count(F.lit(1)).alias("messages"),
        )
    )
    carts = sessions.where(F.col("final_action") == "shoppingcart").select(
        "visitor_id",
        F.col("session.start").cast("timestamp_ntz").alias("session_start"),
        F.col("session.end").cast("timestamp_ntz").alias("session_end"),
        "cart_at",
        "messages",
    )
    log = BatchLog(topic_path)
    run(carts.writeStream.outputMode("append").foreachBatch(log.sink(lambda b, _: b)), checkpoint, max_batches=max_batches)


def read_abandoned_carts(spark: SparkSession, topic_path: str) -> DataFrame:
    return BatchLog(topic_path).read(spark, CART_SCHEMA).drop("batch_id")
