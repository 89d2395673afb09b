"""Per-minute IP traffic kept in a keyed table that reruns and replays never double count.

A run lands its messages into a raw table partitioned by event hour, dropping those landed
before, then recomputes the full totals of every (minute, ip) window its input touches from
the landed messages and upserts them. Copies of a message carry the same line, hence the same
event hour, so both the check against earlier runs and the recompute read only the hours the
input touches, and the check only the input's offset ranges: the cost of a run follows its
input, not the history. Recomputing every touched
window (not only those with new messages) makes a rerun after a failure between the landing
and the upsert complete the upsert; replaying processed messages rewrites the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import traffic as T
from logtide.plans.traffic import per_window_totals
from logtide.session import path_exists
from logtide.sinks import upsert as U
from logtide.sinks.landing import offset_ranges, write_in_offset_order
from logtide.sources.topic import MESSAGE_KEY, distinct_messages

KEYS = ["minute", "ip"]
LANDED = "topic_partition int, topic_offset long, log_ts timestamp, line string, hour string"
# Hour partition of messages without a usable time; they are landed but never summed.
NO_HOUR = "none"


def _with_hour(messages: DataFrame) -> DataFrame:
    parsed = T.parse_traffic_lines(messages.select(*MESSAGE_KEY, "log_ts", "line"))
    hour = F.when(F.col("reason").isNull(), F.date_format(F.col("ts"), "yyyy-MM-dd-HH")).otherwise(
        F.lit(NO_HOUR)
    )
    return parsed.select(*MESSAGE_KEY, "log_ts", "line", hour.alias("hour"))


def _landed(spark: SparkSession, landing: str, hours: list[str]) -> DataFrame:
    return spark.read.schema(LANDED).parquet(landing).where(F.col("hour").isin(hours))


def level_rows(messages: DataFrame, level: str) -> DataFrame:
    """The usable rows of ``level``, copies once; lines that cannot have it are left out before the parse."""
    rows = T.level_filter(T.usable_time(T.parse_traffic_lines(T.may_have_level(messages, level))), level)
    return distinct_messages(rows.select(*MESSAGE_KEY, "ip", "traffic", "ts"))


def upsert_traffic_minutes(
    messages: DataFrame, landing: str, table: str, level: str = "E", width: str = "60 seconds"
) -> int:
    """Land ``messages`` and upsert the full totals of the windows they touch; returns the
    version written. ``width`` must divide an hour, so every window lies in one event hour."""
    spark = messages.sparkSession
    incoming = distinct_messages(_with_hour(messages)).persist()
    # one value per event hour of the input, bounded by its time span
    hours = [r.hour for r in incoming.select("hour").distinct().collect()]
    fresh = incoming
    ranges = offset_ranges(incoming)
    if ranges is not None and path_exists(spark, landing):
        landed_keys = _landed(spark, landing, hours).where(ranges).select("hour", *MESSAGE_KEY)
        fresh = incoming.join(landed_keys, ["hour", *MESSAGE_KEY], "left_anti")
    write_in_offset_order(fresh, landing, "hour")

    touched = per_window_totals(level_rows(incoming.drop("hour"), level), width).select(*KEYS).distinct()
    landed = _landed(spark, landing, [h for h in hours if h != NO_HOUR]).drop("hour")
    totals = per_window_totals(level_rows(landed, level), width).join(touched, KEYS, "left_semi")
    version = U.next_version(spark, table)
    U.upsert(totals, table, version)
    incoming.unpersist()
    return version


def read_traffic_minutes(spark: SparkSession, table: str) -> DataFrame:
    """Current content of the per-minute traffic table."""
    return U.read_table(spark, table, KEYS, schema="minute string, ip string, traffic long").select("minute", "ip", "traffic")
