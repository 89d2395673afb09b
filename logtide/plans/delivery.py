"""Delivery report of both stored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.delivery import delivery_report
from logtide.sources.tables import read_table


def topic_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: deliveries, messages, re-delivered copies, producer retries,
    offset range and missing offsets."""
    reports = [
        delivery_report(read_table(spark, folder, table)).select(F.lit(table).alias("source"), "*")
        for table in ("traffic_log", "event_log")
    ]
    return reports[0].unionByName(reports[1])


# Reference SQL (DuckDB) of the delivery report, used by the tests.
TOPIC_DELIVERY_REPORT_SQL = """
WITH raw AS (SELECT 'traffic_log' AS source, * FROM traffic_log
             UNION ALL SELECT 'event_log', * FROM event_log),
d AS (SELECT DISTINCT source, topic_partition, topic_offset, line FROM raw),
r AS (SELECT a.source, a.topic_partition, count(*) AS producer_retries
      FROM d a JOIN d b ON a.source = b.source AND a.topic_partition = b.topic_partition
                       AND a.topic_offset = b.topic_offset + 1 AND a.line IS NOT DISTINCT FROM b.line
      GROUP BY 1, 2),
s AS (SELECT source, topic_partition, count(*) AS messages, min(topic_offset) AS first_offset,
             max(topic_offset) AS last_offset FROM d GROUP BY 1, 2),
t AS (SELECT source, topic_partition, count(*) AS deliveries FROM raw GROUP BY 1, 2)
SELECT s.source, s.topic_partition, t.deliveries, s.messages, t.deliveries - s.messages AS redelivered,
       coalesce(r.producer_retries, 0) AS producer_retries, s.first_offset, s.last_offset,
       s.last_offset - s.first_offset + 1 - s.messages AS missing_offsets
FROM s JOIN t USING (source, topic_partition) LEFT JOIN r USING (source, topic_partition)
"""
