"""The parsed logs as SQL views, batch or streaming, for caller-supplied SQL.

Views: ``access`` (time, domain, num), ``traffic`` (topic_partition, topic_offset, log_ts,
name, country, level, ip, traffic, ts) and ``events`` (topic_partition, topic_offset, log_ts,
name, en, str, time_ms, ts). Only well-formed rows are in them; quarantined ones are in the
reject jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import events as E
from logtide.operators import traffic as T
from logtide.plans import access
from logtide.plans.access import ACCESS_INGEST_SQL
from logtide.plans.events import EXCLUSION_FILTER_SQL
from logtide.plans.traffic import TRAFFIC_PER_MINUTE_SQL
from logtide.sources.tables import read_table, read_table_stream
from logtide.sources.topic import MESSAGE_KEY, distinct_messages

# Default query over the views: well-formed rows per view, a quick health check of a load.
VIEW_SUMMARY_SQL = (
    "SELECT 'access' AS view, count(*) AS rows FROM access "
    "UNION ALL SELECT 'traffic', count(*) FROM traffic "
    "UNION ALL SELECT 'events', count(*) FROM events"
)

# Error traffic, events and requests side by side for every minute that any log has rows for. Each
# log is summed by itself, so none multiplies another. Access times are numbers yyyyMMddHHmm.
MINUTE_OVERVIEW_SQL = """
WITH requests AS (
  SELECT num, try_to_timestamp(CAST(time AS STRING), 'yyyyMMddHHmm') AS ts, CAST(time AS STRING) AS digits
  FROM access WHERE time BETWEEN 100000000000 AND 999999999999),
minutes AS (
  SELECT date_format(ts, 'yyyy-MM-dd HH:mm') AS minute, sum(traffic) AS traffic, 0L AS events, 0L AS requests
  FROM traffic
  WHERE level = 'E' AND unix_micros(ts) <> 0 AND year(ts) BETWEEN 1000 AND 9999 GROUP BY 1
  UNION ALL
  SELECT date_format(ts, 'yyyy-MM-dd HH:mm'), 0L, count(*), 0L FROM events
  WHERE str <> 'c' AND year(ts) BETWEEN 1000 AND 9999 GROUP BY 1
  UNION ALL
  SELECT date_format(ts, 'yyyy-MM-dd HH:mm'), 0L, 0L, sum(num) FROM requests
  WHERE date_format(ts, 'yyyyMMddHHmm') = digits GROUP BY 1)
SELECT minute, sum(traffic) AS traffic, sum(events) AS events, sum(requests) AS requests
FROM minutes GROUP BY minute
"""


def _one_per_message(rows: DataFrame) -> DataFrame:
    if rows.isStreaming:
        return rows.dropDuplicates(MESSAGE_KEY)  # no watermark, which would drop lagging partitions
    return distinct_messages(rows)


def parsed_logs(access_lines: DataFrame, traffic: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """The three parsed logs from their raw forms, one row per topic message."""
    t = T.well_formed(T.parse_traffic_lines(traffic)).select(*MESSAGE_KEY, "log_ts", *T.TYPED_COLUMNS)
    e = E.ingest(E.parse_event_lines(events)).select(*MESSAGE_KEY, "log_ts", *E.TYPED_COLUMNS)
    return {
        "access": access.ingest_rows(access_lines).select("time", "domain", "num"),
        "traffic": _one_per_message(t),
        "events": _one_per_message(e),
    }


def register_log_views(spark: SparkSession, folder: str, streaming: bool = False) -> list[str]:
    """Register ``access``, ``traffic`` and ``events`` over the tables in ``folder``; returns the
    view names. With ``streaming=True`` each view is a stream over the files arriving in the
    subfolders ``access_log``, ``traffic_log`` and ``event_log`` of ``folder``."""
    if streaming:
        raw = {n: read_table_stream(spark, f"{folder}/{n}", n) for n in ("access_log", "traffic_log", "event_log")}
    else:
        raw = {n: read_table(spark, folder, n) for n in ("access_log", "traffic_log", "event_log")}
    views = parsed_logs(raw["access_log"], raw["traffic_log"], raw["event_log"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def log_views_sql(spark: SparkSession, folder: str, sql: str = VIEW_SUMMARY_SQL) -> DataFrame:
    """Run ``sql`` over the parsed log views of the tables in ``folder``."""
    register_log_views(spark, folder)
    return spark.sql(sql)


def log_minute_overview(spark: SparkSession, folder: str, sql: str = MINUTE_OVERVIEW_SQL) -> DataFrame:
    """``minute, traffic, events, requests`` over all three logs, as one replaceable SQL report."""
    return log_views_sql(spark, folder, sql)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOG_MINUTE_OVERVIEW_SQL = (
    "WITH t AS (" + TRAFFIC_PER_MINUTE_SQL + "), e AS (" + EXCLUSION_FILTER_SQL + "), a AS (" + ACCESS_INGEST_SQL + "), "
    """
    r AS (SELECT num, try_strptime(CAST("time" AS VARCHAR), '%Y%m%d%H%M') AS ts, CAST("time" AS VARCHAR) AS d FROM a
          WHERE "time" BETWEEN 100000000000 AND 999999999999),
    m AS (
      SELECT minute, traffic, 0 AS events, 0 AS requests FROM t WHERE minute BETWEEN '1000' AND '9999-12-31 23:59' AND length(minute) = 16
      UNION ALL SELECT strftime(ts, '%Y-%m-%d %H:%M'), 0, 1, 0 FROM e WHERE year(ts) BETWEEN 1000 AND 9999
      UNION ALL SELECT strftime(ts, '%Y-%m-%d %H:%M'), 0, 0, num FROM r WHERE strftime(ts, '%Y%m%d%H%M') = d)
    SELECT minute, CAST(sum(traffic) AS BIGINT) AS traffic, CAST(sum(events) AS BIGINT) AS events,
           CAST(sum(requests) AS BIGINT) AS requests
    FROM m GROUP BY minute
    """
)
