"""Late-row report of the per-minute traffic job: which rows a watermarked stream drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.time import MINUTE_FORMAT, time_text
from logtide.operators.lateness import mark_late, needed_delays
from logtide.plans.events import EVENT_PARSED_SQL, event_messages
from logtide.plans.traffic import TRAFFIC_PARSED_SQL, traffic_messages
from logtide.sources.topic import distinct_messages
from logtide.streaming.windows import event_rows, traffic_rows


def late_rows_per_window(
    messages: DataFrame, level: str = "E", width: str = "60 seconds", delay_ms: int = 3500
) -> DataFrame:
    """``minute, ip, late_rows, late_traffic, on_time_rows, on_time_traffic`` for every window
    that has at least one late row."""
    marked = mark_late(traffic_rows(messages, level), width, delay_ms, distinct=True)
    late = F.col("late")
    report = marked.groupBy("window", "ip").agg(
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("traffic"))), F.lit(0)).cast("bigint").alias("late_traffic"),
        F.count(F.when(~late, 1)).alias("on_time_rows"),
        F.coalesce(F.sum(F.when(~late, F.col("traffic"))), F.lit(0)).cast("bigint").alias("on_time_traffic"),
    )
    return report.where(F.col("late_rows") > 0).select(
        time_text(F.col("window.start"), MINUTE_FORMAT).alias("minute"),
        "ip",
        "late_rows",
        "late_traffic",
        "on_time_rows",
        "on_time_traffic",
    )


def late_data_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, the level-E traffic rows that arrive after their window may have closed."""
    return late_rows_per_window(traffic_messages(spark, folder))


def watermark_delays(spark: SparkSession, folder: str, level: str = "E", excluded: str = "c") -> DataFrame:
    """``source, delay_s, row_count, rows_lost``: what each watermark delay would cost the minute jobs.

    Of each log, ``row_count`` rows need exactly ``delay_s`` seconds to count, and ``rows_lost`` would still be
    dropped as late.
    """
    logs = {
        "traffic_log": traffic_rows(traffic_messages(spark, folder), level),
        "event_log": event_rows(event_messages(spark, folder), excluded).where("ts IS NOT NULL"),
    }
    delays = [
        needed_delays(distinct_messages(rows)).select(F.lit(log).alias("source"), "delay_s", "row_count", "rows_lost")
        for log, rows in logs.items()
    ]
    return delays[0].unionByName(delays[1])


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _delays_sql(source: str, parsed: str, time: str, kept: str) -> str:
    return f"""
  SELECT '{source}' AS source, t, max(t) OVER (
    ORDER BY log_ts, topic_partition, topic_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM ({parsed} SELECT *, {time} AS t FROM r WHERE reason IS NULL AND {kept})"""


WATERMARK_DELAYS_SQL = (
    "WITH w AS (" + _delays_sql("traffic_log", TRAFFIC_PARSED_SQL, "epoch_us(ts)", "level = 'E'") + " UNION ALL "
    + _delays_sql("event_log", EVENT_PARSED_SQL, "time_ms * 1000", "str <> 'c' AND abs(time_ms) <= 9223372036854775")
    + """),
d AS (SELECT source, ahead::HUGEINT - (t::HUGEINT - ((t % 60000000) + 60000000) % 60000000 + 60000000) AS over FROM w),
n AS (SELECT source, CAST(CASE WHEN over >= 0 THEN over // 1000000 + 1 ELSE 0 END AS BIGINT) AS delay_s, count(*) AS row_count
      FROM d GROUP BY 1, 2)
SELECT source, delay_s, row_count, CAST(coalesce(sum(row_count) OVER (
  PARTITION BY source ORDER BY delay_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_lost
FROM n
"""
)
