"""Sessions of the event topic's users, kept right while events still arrive late.

A session ends when its user has no event for longer than a gap. Events of one user within one slot of the
gap's length always share a session, so they become one row before anything is put in order: a user has
at most one row a slot, however many events they send. A micro-batch joins these rows with the stored
sessions of its users, and stores the sessions that change. A session that was joined to an earlier one is
stored again with no events, which withdraws it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.time import duration_micros, tumbling_window
from logtide.operators import events as E
from logtide.plans.events import EVENT_PARSED_SQL
from logtide.sinks.upsert import read_table
from logtide.sources.tables import read_table_stream
from logtide.sources.topic import MESSAGE_KEY, distinct_messages
from logtide.streaming.live import totals_writer
from logtide.streaming.runner import run_batches

KEYS = ["name", "session_start"]
SESSIONS = "name string, session_start timestamp, session_end timestamp, events long, stored boolean"


def slots(messages: DataFrame, excluded: str = "c", gap: str = "30 minutes") -> DataFrame:
    """The events of some messages, one row per user and slot of the length of ``gap``."""
    rows = E.exclude_value(E.ingest(E.parse_event_lines(messages.select(*MESSAGE_KEY, "line"))), excluded)
    rows = distinct_messages(rows.where("ts IS NOT NULL").select(*MESSAGE_KEY, "name", "ts"))
    return rows.groupBy("name", tumbling_window(F.col("ts"), gap)["start"].alias("slot")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count("*").alias("events"), F.lit(False).alias("stored"),
    ).drop("slot")


def join_sessions(parts: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """The sessions that new ``parts`` make with the stored ones, and the stored ones they withdraw.

    Stored sessions that no new part touches are left out.
    """
    parts = parts.where("events > 0")
    in_order = Window.partitionBy("name").orderBy("session_start", F.desc("stored"))
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # a difference that no long holds is longer than any gap
    pause = F.try_subtract(F.unix_micros("session_start"), F.unix_micros(before))
    begins = F.coalesce(pause > duration_micros(gap), F.lit(True))
    start = F.max(F.when(F.col("begins"), F.col("session_start"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    changed = ~F.col("stored")
    part = F.struct(F.col("start").alias("session_start"), "session_end", "events", changed.alias("changed"))
    withdrawn = F.struct("session_start", "session_end", F.lit(0).cast("long").alias("events"), F.lit(True).alias("changed"))
    joined = F.col("stored") & ~F.col("begins")
    rows = parts.withColumn("begins", begins).withColumn("start", start).select(
        "name", F.inline(F.when(joined, F.array(part, withdrawn)).otherwise(F.array(part)))
    )
    return rows.groupBy(*KEYS).agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events"), F.max("changed").alias("changed")
    ).where("changed").select(*KEYS, "session_end", "events", F.lit(True).alias("stored"))


def event_session_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    excluded: str = "c",
    gap: str = "30 minutes",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Keep every user's sessions up to date under ``work``; returns the progress reports.

    Events of the category ``excluded`` and those without a time take no part. Messages delivered again count
    once. The result does not depend on the order of arrival.
    """
    messages = read_table_stream(spark, source, "event_log", max_files)
    write = totals_writer(
        spark, work, lambda batch: slots(batch, excluded, gap), lambda parts: join_sessions(parts, gap),
        KEYS, SESSIONS, by=["name"], keep="events > 0",
    )
    return run_batches(messages, write, f"{work}/checkpoint", "append", trigger)


def read_sessions(spark: SparkSession, work: str) -> DataFrame:
    """``name, session_start, session_end, events`` of every session so far."""
    return read_table(spark, f"{work}/totals", KEYS, schema=SESSIONS).where("events > 0").select(*KEYS, "session_end", "events")


# Reference SQL (DuckDB): the same sessions from all rows at once.
EVENT_SESSIONS_SQL = EVENT_PARSED_SQL + """
, k AS (SELECT name, epoch_ms(time_ms) AS ts, time_ms FROM r
        WHERE reason IS NULL AND str <> 'c' AND time_ms BETWEEN -9223372036854775 AND 9223372036854775),
b AS (SELECT *, coalesce(time_ms::HUGEINT - lag(time_ms) OVER w > 1800000, true) AS begins
      FROM k WINDOW w AS (PARTITION BY name ORDER BY time_ms)),
n AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY name ORDER BY time_ms) AS session FROM b)
SELECT name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM n GROUP BY name, session
"""
