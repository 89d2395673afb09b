"""Which rows a per-window job with a watermark drops as late, computed in batch.

A row is late when some kept row that arrived before it - in arrival order
``(log_ts, topic_partition, topic_offset)`` - has an event time at or past the row's window end
plus the watermark delay: by then the window may be closed, and a streaming job drops the row.

A running maximum of event time over the whole stream in arrival order would answer this, but
needs the stream ordered in one place. The test is turned around instead. For a window ending
at ``E``, let ``first(E)`` be the earliest arrival among rows whose event time is at or past
``E + delay``; a row of that window is late exactly when it arrived after ``first(E)``. Those
rows lie in the event-time bucket (a window of the same width) holding ``E + delay``, at or
past a fixed offset into it, or in any later bucket. So ``first(E)`` comes from two minima per
bucket - the earliest arrival of all its rows and of its rows past the offset - and a minimum
over the later buckets:

* the per-bucket minima are hash aggregates, combined inside each task before the shuffle, so
  no bucket, however busy, is gathered in one task and no raw row is ever sorted;
* the minimum over later buckets is a window over one row per populated bucket (about 10,000
  rows per week of one-minute windows: bounded by the event-time span, not the row count);
* the rows pick up ``first`` of their window by a join on the window start, which adaptive
  execution broadcasts when that table is measured small and splits when a window is skewed.

Arrival is compared as ``(log_ts, rank)``, where ``rank`` packs partition and offset into one
exact decimal. The earliest arrival of a bucket is the earliest ``log_ts`` and, among its rows
at that time, the lowest rank: a first aggregate per ``(bucket, log_ts)`` and a second per
bucket, where ``log_ts`` is unique. Minima ignore re-delivered copies, so Catalyst computes
them from the parsed rows without the dedup; the input is read and parsed once for the minima
and once for the deduplicated rows, a linear cost in place of ordering the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.time import duration_micros
from logtide.sources.topic import ARRIVAL_ORDER, PARTITION_OFFSET_RANK


def _arrival(t: Column, rank: Column) -> Column:
    return F.struct(t.alias("t"), rank.alias("r"))


def earliest_past_threshold(buckets: DataFrame, width_us: int, delay_us: int) -> DataFrame:
    """``_start, _first``: per populated bucket start ``S``, the earliest arrival among rows with
    event time at or past ``S + width + delay``, from the per-bucket minima ``_t_all, _r_all``
    (all rows) and ``_t_tail, _r_tail`` (rows at or past ``delay mod width`` into the bucket)."""
    steps = delay_us // width_us
    target = (steps + 1) * width_us
    tail = F.when(F.col("_t_tail").isNotNull(), _arrival(F.col("_t_tail"), F.col("_r_tail")))
    at_target = F.min(tail).over(Window.orderBy("_start").rangeBetween(target, target))
    # the minimum over all later buckets as a running minimum in descending order: a frame
    # growing from the unbounded end is updated row by row, while one shrinking towards it
    # would be recomputed for every row
    later_first = Window.orderBy(F.col("_start").desc()).rangeBetween(
        Window.unboundedPreceding, -(target + width_us)
    )
    after_target = F.min(_arrival(F.col("_t_all"), F.col("_r_all"))).over(later_first)
    return buckets.select("_start", F.least(at_target, after_target).alias("_first"))


def mark_late(
    rows: DataFrame, width: str = "60 seconds", delay_ms: int = 3500, distinct: bool = False
) -> DataFrame:
    """Add ``window`` and ``late`` (boolean) to rows carrying ``ts`` and the arrival columns.

    Rows without an event time belong to no window and are left out, as ``window`` does.

    ``distinct=True`` first drops re-delivered copies (equal in every column), so each message
    is one row and arrivals are unique.
    """
    width_us = duration_micros(width)
    delay_us = int(delay_ms) * 1000
    offset_us = delay_us % width_us
    if distinct:
        rows = rows.distinct()
    marked = (
        rows.withColumn("window", F.window("ts", width))
        .withColumn("_start", F.unix_micros(F.col("window.start")))
        .withColumn("_t", F.unix_micros("log_ts"))
        .withColumn("_r", F.expr(PARTITION_OFFSET_RANK))
    )
    in_tail = F.unix_micros("ts") - F.col("_start") >= F.lit(offset_us)
    per_time = marked.groupBy("_start", "_t").agg(
        F.min("_r").alias("_r_all"), F.min(F.when(in_tail, F.col("_r"))).alias("_r_tail")
    )
    tail_t = F.when(F.col("_r_tail").isNotNull(), F.col("_t"))
    buckets = per_time.groupBy("_start").agg(
        F.min("_t").alias("_t_all"),
        F.min_by("_r_all", "_t").alias("_r_all"),
        F.min(tail_t).alias("_t_tail"),
        F.min_by("_r_tail", tail_t).alias("_r_tail"),
    )
    firsts = earliest_past_threshold(buckets, width_us, delay_us)
    arrived = _arrival(F.col("_t"), F.col("_r"))
    late = F.coalesce(F.col("_first") < arrived, F.lit(False))
    return (
        marked.join(firsts, "_start")
        .withColumn("late", late)
        .drop("_start", "_t", "_r", "_first")
    )


def needed_delays(rows: DataFrame, width: str = "60 seconds") -> DataFrame:
    """``delay_s, row_count, rows_lost``: the watermark delays with which rows are just not late.

    A row is late with a delay if any row that arrived before it has an event time at or after the end of
    its window plus the delay. ``row_count`` rows need exactly ``delay_s`` whole seconds, ``rows_lost`` need more.
    ``rows`` holds each message once, with its arrival columns and ``ts``.

    The greatest event time before each row is put together from three levels - rows of the same second of
    arrival, seconds of the same hour, hours - so no task orders more than one of these.
    """
    size = duration_micros(width)
    second = F.unix_seconds("log_ts")
    rows = rows.select(*ARRIVAL_ORDER, F.unix_micros("ts").alias("event"), second.alias("second"), F.floor(second / 3600).alias("hour"))

    def before(partition: list[str], order: list[str], value: str) -> Column:
        return F.max(value).over(Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))

    seconds = rows.groupBy("hour", "second").agg(F.max("event").alias("event"))
    hours = seconds.groupBy("hour").agg(F.max("event").alias("event")).select(
        "hour", before([], ["hour"], "event").alias("by_hour")
    )
    seconds = seconds.select("hour", "second", before(["hour"], ["second"], "event").alias("by_second")).join(hours, "hour")
    ahead = F.greatest("by_row", "by_second", "by_hour")  # nulls are passed over
    # as decimals, since the distance of two times may exceed 64 bits
    end = F.col("event").cast("decimal(20,0)") - F.pmod("event", F.lit(size)) + size
    delay = F.when(ahead >= end, F.floor((ahead - end) / 1_000_000) + 1).otherwise(0)
    counts = (
        rows.withColumn("by_row", before(["second"], ARRIVAL_ORDER, "event")).join(seconds.drop("hour"), "second")
        .groupBy(delay.cast("long").alias("delay_s")).agg(F.count("*").alias("row_count"))
    )
    later = Window.orderBy(F.desc("delay_s")).rowsBetween(Window.unboundedPreceding, -1)  # one row a delay
    return counts.withColumn("rows_lost", F.coalesce(F.sum("row_count").over(later), F.lit(0)))
