"""Live window totals: every micro-batch stores the new total of each window it touched.

No row is dropped for lateness: a window stays open, and a late row updates it. The totals are kept in
a keyed table of which a micro-batch reads and replaces its own windows only. Messages delivered
again, even days later, are recognised by the offsets consumed so far, which are kept as
runs: one row a topic partition while offsets have no gaps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.time import MINUTE_FORMAT, time_text, tumbling_window
from logtide.sinks.upsert import compact, read_table, upsert
from logtide.sources.topic import ARRIVAL_ORDER, MESSAGE_KEY
from logtide.streaming.consumed import batch_folder, extended, last_batch, runs, unseen
from logtide.streaming.windows import event_rows, traffic_rows

CONSUMED = "topic_partition int, first long, last long, reached long"
TRAFFIC_KEYS, TRAFFIC_TOTALS = ["minute", "ip"], "minute string, ip string, traffic long"
EVENT_KEYS = ["window_start", "str"]
EVENT_TOTALS = (
    "window_start timestamp, str string, sum long, last_ts timestamp, "
    "last struct<log_ts:timestamp,topic_partition:int,topic_offset:long>"
)


def traffic_totals(messages: DataFrame, level: str = "E", width: str = "60 seconds") -> DataFrame:
    """``minute, ip, traffic``: the totals of some messages."""
    rows = traffic_rows(messages, level).distinct()
    sums = rows.groupBy(F.window("ts", width).alias("window"), "ip").agg(F.sum("traffic").cast("bigint").alias("traffic"))
    return sums.select(time_text(F.col("window.start"), MINUTE_FORMAT).alias("minute"), "ip", "traffic")


def add_traffic(totals: DataFrame) -> DataFrame:
    """One total of every window from several partial ones."""
    return totals.groupBy(*TRAFFIC_KEYS).agg(F.sum("traffic").cast("bigint").alias("traffic"))


def event_totals(messages: DataFrame, excluded: str = "c", width: str = "60 seconds") -> DataFrame:
    """``window_start, str, sum, last_ts, last``: counts of some messages, with the event time and
    place of the last one to arrive."""
    rows = event_rows(messages, excluded).distinct()
    return add_events(rows.where("ts IS NOT NULL").select(
        tumbling_window(F.col("ts"), width)["start"].alias("window_start"), "str", F.lit(1).cast("long").alias("sum"),
        F.col("ts").alias("last_ts"), F.struct(*ARRIVAL_ORDER).alias("last"),
    ))


def add_events(totals: DataFrame) -> DataFrame:
    """One count of every window from several partial ones, with the last arrival of all."""
    return totals.groupBy(*EVENT_KEYS).agg(
        F.sum("sum").alias("sum"), F.max_by("last_ts", "last").alias("last_ts"), F.max("last").alias("last")
    )


def totals_writer(
    spark: SparkSession,
    work: str,
    totals: Callable[[DataFrame], DataFrame],
    add: Callable[[DataFrame], DataFrame],
    keys: list[str],
    schema: str,
    compact_every: int = 20,
    by: list[str] | None = None,
    keep: str = "true",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that adds the messages not consumed before to ``work/totals``.

    What a batch changes becomes the version of its id, computed from the versions before it, so a
    replayed batch replaces its own changes. ``add`` also gets the stored rows that equal a new one in ``by``
    (default: all keys). Rows for which ``keep`` does not hold leave the table when it is compacted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        last = last_batch(spark, f"{work}/consumed", batch_id)
        consumed = None if last is None else spark.read.schema(CONSUMED).parquet(batch_folder(f"{work}/consumed", last))
        new = totals(unseen(batch, consumed, *MESSAGE_KEY)).persist()
        prior = read_table(spark, f"{work}/totals", keys, batch_id - 1, schema, only=new, by=by)
        upsert(add(new.unionByName(prior.select(*new.columns))), f"{work}/totals", batch_id)
        if batch_id % compact_every == compact_every - 1:
            compact(spark, f"{work}/totals", keys, batch_id, keep, by)
        extended(consumed, runs(batch, *MESSAGE_KEY), "topic_partition").write.mode("overwrite").parquet(
            batch_folder(f"{work}/consumed", batch_id)
        )
        new.unpersist()

    return write
