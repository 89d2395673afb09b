"""Traffic-record export: wire-format lines, topic payloads and the export/ingest round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import traffic as T
from logtide.plans.traffic import traffic_parsed_sql
from logtide.operators.export import topic_payloads, traffic_lines
from logtide.session import fresh_dir
from logtide.sinks.topic import publish_folder
from logtide.sources.tables import read_table

# Topic that receives the exported traffic lines.
DEFAULT_TOPIC = "test"


def traffic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_records")


def traffic_export(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, line``: each traffic record in the tab-separated traffic-log format."""
    return traffic_lines(traffic_records(spark, folder))


def traffic_publish(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, target: str | None = None
) -> DataFrame:
    """Publish each record's line as an unkeyed message and return the messages handed over.

    Without a broker the messages go to a topic folder in the shared checkpoint area; with
    the Kafka connector, ``logtide.sinks.topic.publish_kafka`` sends the same payload rows.
    """
    payloads = topic_payloads(traffic_export(spark, folder), topic)
    path = target or fresh_dir(spark, "traffic-topic")
    publish_folder(payloads, path)
    return spark.read.parquet(path)


def export_ingest_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export records as lines, parse them back, keep those with a usable time."""
    lines = traffic_lines(traffic_records(spark, folder))
    parsed = T.parse_traffic_lines(lines)
    return T.usable_time(parsed).select(
        "record_id", "name", "country", "level", "ip", "traffic", F.col("ts")
    )


# Reference SQL (DuckDB) of the traffic-log export, used by the tests.
TRAFFIC_EXPORT_SQL = """
SELECT record_id,
       coalesce(name, '') || chr(9) || coalesce(country, '') || chr(9) || coalesce(level, '') || chr(9)
       || coalesce(ip, '') || chr(9) || coalesce(CAST(traffic AS VARCHAR), '') || chr(9)
       || coalesce(strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S'), '') || chr(9) AS line
FROM traffic_records
"""

TRAFFIC_PUBLISH_SQL = (
    "SELECT record_id, 'test' AS topic, CAST(NULL AS VARCHAR) AS msg_key, line AS value FROM ("
    + TRAFFIC_EXPORT_SQL
    + ")"
)

EXPORT_INGEST_ROUNDTRIP_SQL = traffic_parsed_sql(TRAFFIC_EXPORT_SQL, "record_id") + """
SELECT record_id, name, country, level, ip, traffic, ts FROM r WHERE reason IS NULL
"""
