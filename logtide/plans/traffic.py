"""Traffic-topic jobs: ingest, quarantine, filters and per-IP event-time windows.

Each job exists in two forms: a function over DataFrames (composable, also used by the
streaming jobs) and a ``(spark, folder)`` entry point that reads the stored ``traffic_log``
topic dump from ``folder`` with its declared schema.

Plan shape of the window jobs: one scan (only ``topic_partition, topic_offset, line``), a
fused parse/filter/project stage, a dedup exchange on the message key holding only level-E
rows with three small columns, then a partial-aggregate exchange on ``(window, ip)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.time import MINUTE_FORMAT, time_text
from logtide.operators import traffic as T
from logtide.operators.windows import window_sum, window_values
from logtide.sources.tables import read_table
from logtide.sources.topic import ARRIVAL_ORDER, MESSAGE_KEY, distinct_messages

HOUR_FORMAT = "yyyy-MM-dd HH:mm"


def traffic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored traffic topic, with copies of re-delivered messages still in it."""
    return read_table(spark, folder, "traffic_log")


# ---------------------------------------------------------------- DataFrame -> DataFrame


def ingest_rows(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed rows of the well-formed messages, one per message."""
    parsed = T.parse_traffic_lines(messages.select(*MESSAGE_KEY, "line"))
    return distinct_messages(T.ingest(parsed, on_error))


def reject_rows(messages: DataFrame) -> DataFrame:
    """One row per message that carries no usable traffic row, with its first reason."""
    parsed = T.parse_traffic_lines(messages.select(*MESSAGE_KEY, "line"))
    return distinct_messages(T.rejects(parsed))


def timed_rows(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Well-formed rows with a usable time (parsed, not the epoch sentinel)."""
    parsed = T.parse_traffic_lines(messages)
    if on_error == "fail":
        parsed = T.enforce_well_formed(parsed)
    return T.usable_time(parsed)


def level_rows(messages: DataFrame, level: str = "E", on_error: str = "reject") -> DataFrame:
    """Level-filtered timed rows projected to the window inputs, one per message."""
    if on_error == "reject":
        messages = T.may_have_level(messages, level)
    rows = T.level_filter(timed_rows(messages, on_error), level)
    return distinct_messages(rows.select(*MESSAGE_KEY, "ip", "traffic", "ts"))


def per_window_totals(
    level_filtered: DataFrame, width: str = "60 seconds", label: str = "minute"
) -> DataFrame:
    """``label, ip, traffic``: traffic per IP per tumbling window, labelled by window start."""
    sums = window_sum(level_filtered, ["ip"], "traffic", width=width)
    return sums.select(
        time_text(F.col("window.start"), MINUTE_FORMAT).alias(label),
        "ip",
        F.col("total").alias("traffic"),
    )


# ---------------------------------------------------------------- (spark, folder) entry points


def traffic_ingest(spark: SparkSession, folder: str, on_error: str = "reject") -> DataFrame:
    """Typed traffic rows, well-formed messages only (malformed ones are quarantined, or fail
    the run with ``on_error="fail"``)."""
    return ingest_rows(traffic_messages(spark, folder), on_error)


def traffic_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined traffic messages with one reason each."""
    return reject_rows(traffic_messages(spark, folder))


def bad_time_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Typed traffic rows whose time parsed and is not the epoch sentinel."""
    rows = timed_rows(traffic_messages(spark, folder).select(*MESSAGE_KEY, "line"))
    return distinct_messages(rows.select(*MESSAGE_KEY, *T.TYPED_COLUMNS))


def level_filter(spark: SparkSession, folder: str, level: str = "E") -> DataFrame:
    """Timed rows of one level, projected to partition, offset, ip, traffic and ts."""
    return level_rows(traffic_messages(spark, folder).select(*MESSAGE_KEY, "line"), level)


def traffic_per_minute(
    spark: SparkSession,
    folder: str,
    level: str = "E",
    width: str = "60 seconds",
    on_error: str = "reject",
) -> DataFrame:
    """Total traffic of one level per IP per one-minute event-time window; late rows count.

    ``on_error="fail"`` stops at the first malformed message instead of leaving it to the
    quarantine (``traffic_rejects``).
    """
    messages = traffic_messages(spark, folder).select(*MESSAGE_KEY, "line")
    return per_window_totals(level_rows(messages, level, on_error), width, "minute")


def traffic_per_hour(spark: SparkSession, folder: str, level: str = "E") -> DataFrame:
    """Total traffic of one level per IP per one-hour event-time window."""
    rows = level_rows(traffic_messages(spark, folder).select(*MESSAGE_KEY, "line"), level)
    sums = window_sum(rows, ["ip"], "traffic", width="1 hour")
    return sums.select(
        time_text(F.col("window.start"), HOUR_FORMAT).alias("hour"),
        "ip",
        F.col("total").alias("traffic"),
    )


def traffic_top_ips(spark: SparkSession, folder: str, k: int = 10, level: str = "E") -> DataFrame:
    """The IPs with the most traffic of one level in every hour: all whose rank is at most ``k``.

    Equal traffic shares a rank, so an hour may list more than ``k``.
    """
    totals = traffic_per_hour(spark, folder, level)
    rank = F.rank().over(Window.partitionBy("hour").orderBy(F.desc("traffic")))
    return totals.withColumn("rank", rank).where(F.col("rank") <= k).select("hour", "rank", "ip", "traffic")


def traffic_per_minute_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Total traffic per level (exact text), IP and minute window, all levels in one pass."""
    rows = timed_rows(traffic_messages(spark, folder).select(*MESSAGE_KEY, "line"))
    rows = distinct_messages(rows.select(*MESSAGE_KEY, "level", "ip", "traffic", "ts"))
    sums = window_sum(rows, ["level", "ip"], "traffic")
    return sums.select(
        time_text(F.col("window.start"), MINUTE_FORMAT).alias("minute"),
        "level",
        "ip",
        F.col("total").alias("traffic"),
    )


def window_apply(spark: SparkSession, folder: str, level: str = "E") -> DataFrame:
    """Every traffic value of one IP and minute window, in arrival order, as one array."""
    messages = traffic_messages(spark, folder)
    rows = T.level_filter(T.usable_time(T.parse_traffic_lines(messages)), level)
    rows = rows.select(*ARRIVAL_ORDER, "ip", "traffic", "ts")
    lists = window_values(rows, ["ip"], "traffic", ARRIVAL_ORDER, distinct=True)
    return lists.select(
        F.col("window.start").alias("window_start"),
        "ip",
        F.col("values").alias("traffic_values"),
        time_text(F.col("first_ts"), MINUTE_FORMAT).alias("first_minute"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same results stated independently in DuckDB SQL over the raw tables, used by the tests.


def traffic_parsed_sql(source: str, keys: str) -> str:
    """CTEs ending in ``r``: the rows of ``source`` (with ``keys`` and ``line``) parsed, with
    the first reject reason; DuckDB's string split keeps trailing empty fields, so they are
    trimmed first, as the JVM split does."""
    return f"""
WITH m AS ({source}),
s AS (
  SELECT {keys}, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM m),
p AS (
  SELECT *, len(f) AS n, f[1] AS name, f[2] AS country, f[3] AS level, f[4] AS ip,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS traffic,
         CASE WHEN strftime(try_strptime(f[6], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[6]
              THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END AS ts
  FROM s),
r AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                 WHEN n < 6 THEN 'short'
                 WHEN traffic IS NULL THEN 'bad_traffic'
                 WHEN ts IS NULL OR epoch(ts) = 0 THEN 'bad_time' END AS reason
  FROM p)
"""


TRAFFIC_PARSED_SQL = traffic_parsed_sql(
    "SELECT DISTINCT * FROM traffic_log", "topic_partition, topic_offset, log_ts"
)

TRAFFIC_LANDING_SQL = "SELECT DISTINCT topic_partition, topic_offset, log_ts, line FROM traffic_log"

TRAFFIC_INGEST_SQL = TRAFFIC_PARSED_SQL + """
SELECT topic_partition, topic_offset, name, country, level, ip, traffic, ts
FROM r WHERE reason IS NULL OR reason = 'bad_time'
"""

BAD_TIME_FILTER_SQL = TRAFFIC_PARSED_SQL + """
SELECT topic_partition, topic_offset, name, country, level, ip, traffic, ts
FROM r WHERE reason IS NULL
"""

TRAFFIC_REJECTS_SQL = TRAFFIC_PARSED_SQL + """
SELECT topic_partition, topic_offset, line, reason FROM r WHERE reason IS NOT NULL
"""

TRAFFIC_PER_MINUTE_SQL = TRAFFIC_PARSED_SQL + """
SELECT strftime(date_trunc('minute', ts), '%Y-%m-%d %H:%M') AS minute, ip,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM r WHERE reason IS NULL AND level = 'E' GROUP BY 1, 2
"""

TRAFFIC_PER_HOUR_SQL = TRAFFIC_PARSED_SQL + """
SELECT strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M') AS hour, ip,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM r WHERE reason IS NULL AND level = 'E' GROUP BY 1, 2
"""

TRAFFIC_TOP_IPS_SQL = "WITH h AS (" + TRAFFIC_PER_HOUR_SQL + """)
SELECT hour, CAST(rank() OVER (PARTITION BY hour ORDER BY traffic DESC) AS INTEGER) AS rank, ip, traffic
FROM h QUALIFY rank <= 10
"""

TRAFFIC_PER_MINUTE_BY_LEVEL_SQL = TRAFFIC_PARSED_SQL + """
SELECT strftime(date_trunc('minute', ts), '%Y-%m-%d %H:%M') AS minute, level, ip,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM r WHERE reason IS NULL GROUP BY 1, 2, 3
"""

LEVEL_FILTER_SQL = TRAFFIC_PARSED_SQL + """
SELECT topic_partition, topic_offset, ip, traffic, ts
FROM r WHERE reason IS NULL AND level = 'E'
"""

WINDOW_APPLY_SQL = TRAFFIC_PARSED_SQL + """
SELECT date_trunc('minute', ts) AS window_start, ip,
       list(traffic ORDER BY log_ts, topic_partition, topic_offset) AS traffic_values,
       strftime(arg_min(ts, (log_ts, topic_partition, topic_offset)), '%Y-%m-%d %H:%M') AS first_minute
FROM r WHERE reason IS NULL AND level = 'E' GROUP BY 1, 2
"""
