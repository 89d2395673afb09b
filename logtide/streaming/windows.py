"""Watermarked event-time windows over topic streams, each closed window emitted once.

The watermark is the largest event time among kept rows minus the delay (3.5 s by default),
assigned after the filters so dropped rows never move it. Re-delivered copies of a message are
removed by a dedup keyed on ``(topic_partition, topic_offset, window)``: the window column
carries the event-time watermark, so the dedup state of a message lives exactly as long as
its window is open, and a copy arriving later falls into a closed window and is dropped with
the other late rows.

Spark advances the watermark between micro-batches, so a late row can still count in the
batch that moves the watermark; closed windows are emitted once in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.time import MINUTE_FORMAT, SECOND_FORMAT, has_stream_window, time_text
from logtide.operators import events as E
from logtide.operators import traffic as T
from logtide.sources.topic import ARRIVAL_ORDER, MESSAGE_KEY

DEFAULT_DELAY = "3500 milliseconds"


def _windowed(rows: DataFrame, ts: str, width: str, delay: str) -> DataFrame:
    """Watermark, window and dedup; event time continues as plain ``event_us`` microseconds,
    since a stream may carry only one event-time column (now ``window``)."""
    with_window = (
        rows.withWatermark(ts, delay)
        .withColumn("window", F.window(F.col(ts), width))
        .withColumn("event_us", F.unix_micros(F.col(ts)))
        .drop(ts)
    )
    return with_window.dropDuplicates([*MESSAGE_KEY, "window"])


def traffic_rows(messages: DataFrame, level: str = "E", on_error: str = "reject") -> DataFrame:
    """Level-filtered, timed traffic rows of a topic stream (or table)."""
    if on_error == "reject":
        messages = T.may_have_level(messages, level)
    parsed = T.parse_traffic_lines(messages)
    if on_error == "fail":
        parsed = T.enforce_well_formed(parsed)
    rows = T.level_filter(T.usable_time(parsed), level)
    return rows.select(*MESSAGE_KEY, "log_ts", "ip", "traffic", "ts")


def traffic_per_minute(
    messages: DataFrame,
    level: str = "E",
    width: str = "60 seconds",
    delay: str = DEFAULT_DELAY,
    on_error: str = "reject",
) -> DataFrame:
    """``minute, ip, traffic`` per closed window of a traffic-topic stream (append mode)."""
    rows = _windowed(traffic_rows(messages, level, on_error), "ts", width, delay)
    sums = rows.groupBy("window", "ip").agg(F.sum("traffic").cast("bigint").alias("traffic"))
    return sums.select(
        time_text(F.col("window.start"), MINUTE_FORMAT).alias("minute"), "ip", "traffic"
    )


def event_rows(messages: DataFrame, excluded: str = "c", on_error: str = "reject") -> DataFrame:
    """Well-formed event rows of a topic stream (or table) without the excluded category."""
    parsed = E.parse_event_lines(messages)
    rows = E.exclude_value(E.ingest(parsed, on_error), excluded)
    return rows.select(*MESSAGE_KEY, "log_ts", "str", "ts")


def events_per_minute(
    messages: DataFrame,
    excluded: str = "c",
    width: str = "60 seconds",
    delay: str = DEFAULT_DELAY,
    on_error: str = "reject",
) -> DataFrame:
    """``window_start, time, str, sum`` per closed window of an event-topic stream."""
    rows = event_rows(messages, excluded, on_error).where(has_stream_window(F.col("ts")))
    rows = _windowed(rows, "ts", width, delay)
    counts = rows.groupBy("window", "str").agg(
        F.count(F.lit(1)).alias("sum"),
        F.max_by(F.col("event_us"), F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("last_us"),
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        time_text(F.timestamp_micros(F.col("last_us")), SECOND_FORMAT).alias("time"),
        "str",
        "sum",
    )
