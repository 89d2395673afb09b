"""Tumbling event-time windows: sums, counts with an arrival-order label, ordered value lists.

Every aggregate here is a built-in Spark aggregate, so Spark plans a partial aggregate before
the shuffle and a final one after it: a hot key (one IP holding a large share of the rows)
reaches the final task as one partial row per map task, never as its raw rows. The same
functions work on a streaming DataFrame (add a watermark first for append output).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.time import tumbling_window
from logtide.sources.topic import PARTITION_OFFSET_RANK


def _window(ts: str, width: str) -> Column:
    return F.window(F.col(ts), width).alias("window")


def window_sum(
    rows: DataFrame, keys: list[str], value: str, ts: str = "ts", width: str = "60 seconds"
) -> DataFrame:
    """``window, *keys, total``: sum of ``value`` per key and tumbling window (BIGINT)."""
    return rows.groupBy(_window(ts, width), *keys).agg(
        F.sum(F.col(value)).cast("bigint").alias("total")
    )



def window_count_last(
    rows: DataFrame, keys: list[str], ts: str = "ts", width: str = "60 seconds", distinct: bool = True
) -> DataFrame:
    """``window, *keys, count, last_ts``: messages per key and tumbling window, and the event time
    of the message that arrived last - greatest ``(log_ts, topic_partition, topic_offset)``.

    "Greatest by a struct" is not hash-aggregatable, so it is split in two hash aggregates: per
    ``(window, keys, log_ts)`` the count and the event time at the greatest partition/offset
    (an order-preserving decimal), then per ``(window, keys)`` the sum and the event time at the
    greatest ``log_ts``, which is unique at that level. One exchange on
    ``(window, keys, log_ts)`` - spread by broker time, so a hot key is split - serves the
    message dedup (``distinct=True``) and the first level; the second level combines partial
    counts before its exchange.
    """
    windowed = rows.where(F.col(ts).isNotNull()).withColumn("window", tumbling_window(F.col(ts), width)).repartition(
        "window", *keys, "log_ts"
    )
    if distinct:
        windowed = windowed.distinct()
    per_time = windowed.groupBy("window", *keys, "log_ts").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(ts), F.expr(PARTITION_OFFSET_RANK)).alias("_ts"),
    )
    return per_time.groupBy("window", *keys).agg(
        F.sum("_n").alias("count"), F.max_by(F.col("_ts"), F.col("log_ts")).alias("last_ts")
    )


def window_values(
    rows: DataFrame,
    keys: list[str],
    value: str,
    order: list[str],
    ts: str = "ts",
    width: str = "60 seconds",
    distinct: bool = False,
) -> DataFrame:
    """``window, *keys, values, first_ts``: every ``value`` of a key's window, in ``order``.

    The whole-window form of a window function: the caller's logic then runs on the array with
    higher-order functions (``F.transform``, ``F.aggregate``) inside generated code. The array
    of one window is inherent in the result, so it is built in one task; windows are short and
    keyed, which keeps each array bounded by one key's traffic in one window.

    ``distinct=True`` keeps one entry per distinct ``(order, ts, value)``: re-delivered copies
    of a message, identical in all of these, collapse inside the aggregate (already in the
    partial one before the shuffle), so no separate dedup shuffle is needed. ``order`` must
    then identify a row, as the arrival columns of a topic message do.
    """
    entry = F.struct(*[F.col(c) for c in order], F.col(ts).alias("_ts"), F.col(value).alias("_v"))
    collect = F.collect_set if distinct else F.collect_list
    grouped = rows.groupBy(_window(ts, width), *keys).agg(
        F.array_sort(collect(entry)).alias("_entries")
    )
    return grouped.select(
        "window",
        *keys,
        F.transform("_entries", lambda e: e["_v"]).alias("values"),
        F.col("_entries")[0]["_ts"].alias("first_ts"),
    )
