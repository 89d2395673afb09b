"""Closed minute windows of a topic whose partitions advance at their own speeds.

Spark's watermark follows the fastest partition of a topic, so a partition that lags behind loses
rows. This job keeps the event time that each partition has reached, and closes a window when the
partitions it waits for have all passed it. It therefore decides itself which rows are late, and
stores them per micro-batch and window.

A micro-batch writes everything it changes under its own id, from what the batch before left:

* ``rejects`` - messages that hold no usable row, with a reason;
* ``consumed`` - the offsets read so far and the event time reached, by partition;
* ``windows`` - the closed windows' totals, and the sums so far of the open ones;
* ``report`` - how many rows of each window were counted or dropped.

So a replayed batch replaces its own results, and a restart goes on from the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.time import MINUTE_FORMAT, duration_micros, time_text
from logtide.operators import traffic as T
from logtide.session import remove_folder
from logtide.sources.tables import read_table_stream
from logtide.sources.topic import MESSAGE_KEY
from logtide.streaming.consumed import batch_folder, extended, last_batch, runs, unseen
from logtide.streaming.runner import run_batches
from logtide.streaming.windows import DEFAULT_DELAY

CONSUMED = "topic_partition int, first long, last long, reached long"
WINDOWS = "start long, ip string, traffic long, closed boolean"
REPORT = "start long, rows_counted long, rows_dropped long, batch_id long"


def _passed(reached: dict[int, int], wait_for: list[int] | None) -> int | None:
    """The event time (microseconds) that the awaited partitions have all reached; without a list,
    the one that any partition has."""
    if wait_for is None:
        return max(reached.values(), default=None)
    return min(reached[p] for p in wait_for) if wait_for and all(p in reached for p in wait_for) else None


def traffic_minutes_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    level: str = "E",
    width: str = "60 seconds",
    delay: str = DEFAULT_DELAY,
    wait_for: list[int] | None = None,
    on_error: str = "reject",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Traffic per IP and closed window, each window written once; returns the progress reports.

    A partition has passed a window when it held a row at or after the window's end plus ``delay``. With
    ``wait_for``, the topic's partitions, a window closes when each of them has passed it: a partition that
    lags loses nothing, and one without rows of ``level`` holds all windows open. Without it, the first
    partition to pass a window closes it. Only what was passed before a micro-batch makes its rows late.
    """
    messages = read_table_stream(spark, source, "traffic_log", max_files)
    size, grace = duration_micros(width), duration_micros(delay)
    made: list[str] = []

    def read(name: str, batch_id: int | None, schema: str) -> DataFrame | None:
        return None if batch_id is None else spark.read.schema(schema).parquet(batch_folder(f"{work}/{name}", batch_id))

    def reached(consumed: DataFrame | None) -> dict[int, int]:
        if consumed is None:
            return {}
        rows = consumed.where("reached IS NOT NULL").groupBy("topic_partition").agg(F.max("reached")).collect()
        return dict(map(tuple, rows))  # one row a partition

    def over(limit: int | None) -> Column:
        return F.lit(False) if limit is None else F.col("start") + size + grace <= limit

    def write(batch: DataFrame, batch_id: int) -> None:
        last = last_batch(spark, f"{work}/windows", batch_id)
        consumed = read("consumed", last, CONSUMED)
        parsed = T.parse_traffic_lines(batch.select(*MESSAGE_KEY, "line"))
        if on_error == "fail":
            parsed = T.enforce_well_formed(parsed)
        used = F.col("reason").isNull() & (F.col("level") == level)
        event = F.when(used, F.unix_micros("ts"))
        rows = unseen(parsed, consumed, *MESSAGE_KEY).select(
            *MESSAGE_KEY, F.when(used, F.col("ip")).alias("ip"), F.when(used, F.col("traffic")).alias("traffic"),
            event.alias("event"), (event - F.pmod(event, F.lit(size))).alias("start"),
            "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        ).distinct().persist()
        rows.where("reason IS NOT NULL").select(*MESSAGE_KEY, "line", "reason").write.mode("overwrite").parquet(
            batch_folder(f"{work}/rejects", batch_id)
        )
        extended(consumed, runs(rows, *MESSAGE_KEY, F.col("event")), "topic_partition").write.mode("overwrite").parquet(
            batch_folder(f"{work}/consumed", batch_id)
        )
        late = over(_passed(reached(consumed), wait_for))
        closing = over(_passed(reached(read("consumed", batch_id, CONSUMED)), wait_for))
        kept = rows.where("start IS NOT NULL")
        kept.groupBy("start").agg(
            F.count(F.when(~late, 1)).alias("rows_counted"), F.count(F.when(late, 1)).alias("rows_dropped")
        ).write.mode("overwrite").parquet(batch_folder(f"{work}/report", batch_id))
        sums = kept.where(~late).select("start", "ip", "traffic")
        windows = read("windows", last, WINDOWS)
        if windows is not None:
            sums = sums.unionByName(windows.where("NOT closed").drop("closed"))
        sums.groupBy("start", "ip").agg(F.sum("traffic").cast("bigint").alias("traffic")).withColumn(
            "closed", closing
        ).write.mode("overwrite").partitionBy("closed").parquet(batch_folder(f"{work}/windows", batch_id))
        rows.unpersist()
        # open sums are needed by the next batch, and by a replay of it
        made.append(batch_folder(f"{work}/windows", batch_id) + "/closed=false")
        if len(made) > 2:
            remove_folder(spark, made.pop(0))

    return run_batches(messages, write, f"{work}/checkpoint", "append", trigger)


def read_closed_minutes(spark: SparkSession, work: str) -> DataFrame:
    """``minute, ip, traffic`` of every closed window."""
    closed = spark.read.schema(WINDOWS).parquet(f"{work}/windows").where("closed")
    return closed.select(time_text(F.timestamp_micros("start"), MINUTE_FORMAT).alias("minute"), "ip", "traffic")


def read_minute_report(spark: SparkSession, work: str) -> DataFrame:
    """``batch_id, minute, rows_counted, rows_dropped`` of every micro-batch and window it had rows for."""
    report = spark.read.schema(REPORT).parquet(f"{work}/report")
    minute = time_text(F.timestamp_micros("start"), MINUTE_FORMAT)
    return report.select("batch_id", minute.alias("minute"), "rows_counted", "rows_dropped")
